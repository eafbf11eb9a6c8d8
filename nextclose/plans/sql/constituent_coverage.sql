-- uses: index_slots, panel_with_target, current_bars
WITH cells AS (
    SELECT index_code, slot, ticker, trade_date, close_price,
           min(if(close_price IS NULL, NULL, trade_date)) OVER (PARTITION BY index_code, slot)
               AS first_close
    FROM index_slots LEFT JOIN panel_with_target USING (index_code)
    LEFT JOIN current_bars USING (ticker, trade_date))
SELECT index_code, slot, ticker, count(trade_date) AS sessions, count(close_price) AS observed,
       count(*) FILTER (trade_date < first_close) AS backward_filled,
       count(*) FILTER (trade_date > first_close AND close_price IS NULL) AS forward_filled,
       count(close_price) = 0 AS is_skipped
FROM cells GROUP BY index_code, slot, ticker
