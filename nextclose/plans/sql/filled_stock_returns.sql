-- uses: current_bars
WITH lives AS (
    SELECT ticker, min(trade_date) AS first_bar, max(trade_date) AS last_bar
    FROM current_bars GROUP BY ticker HAVING count(close_price) > 0),
sessions AS (
    SELECT ticker, trade_date
    FROM lives JOIN (SELECT DISTINCT trade_date FROM stock_bars)
        ON trade_date BETWEEN first_bar AND last_bar),
filled AS (
    SELECT ticker, trade_date,
           coalesce(last_value(close_price IGNORE NULLS) OVER (t ORDER BY trade_date),
                    last_value(close_price IGNORE NULLS) OVER (t ORDER BY trade_date DESC))
               AS close_price,
           close_price IS NULL AS is_filled
    FROM sessions LEFT JOIN current_bars USING (ticker, trade_date)
    WINDOW t AS (PARTITION BY ticker))
SELECT *, close_price / nullif(lag(close_price) OVER w, 0) - 1 AS stock_return,
       lag(close_price) OVER w / nullif(lag(close_price, 2) OVER w, 0) - 1 AS return_lag1
FROM filled WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
