-- uses: current_bars
WITH pairs AS (
    SELECT ticker, trade_date AS day_before, lead(trade_date) OVER w AS day_after,
           close_price AS close_before, lead(close_price) OVER w AS close_after
    FROM current_bars WHERE close_price IS NOT NULL
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date))
SELECT ticker, min(trade_date) AS gap_start, max(trade_date) AS gap_end,
       count(*) AS missing_sessions, close_before, close_after
FROM pairs JOIN (SELECT DISTINCT trade_date FROM stock_bars)
    ON trade_date > day_before AND trade_date < day_after
GROUP BY ticker, day_before, close_before, close_after
