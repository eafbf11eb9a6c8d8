-- uses: current_levels
SELECT *, lead(trade_date) OVER w AS next_date,
       lead(index_close) OVER w / nullif(index_close, 0) - 1 AS target_return,
       (target_return > 0)::INTEGER AS direction
FROM current_levels WINDOW w AS (PARTITION BY index_code ORDER BY trade_date)
