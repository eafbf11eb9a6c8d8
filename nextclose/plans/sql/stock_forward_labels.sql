-- uses: current_bars
SELECT ticker, trade_date, lead(trade_date) OVER w AS next_date,
       lead(close_price) OVER w / nullif(close_price, 0) - 1 AS target_return,
       (target_return > 0)::INTEGER AS direction
FROM current_bars WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
QUALIFY target_return IS NOT NULL
