-- The return between each ticker's consecutive positive closes.
-- uses: current_bars
SELECT ticker, trade_date,
       close_price / lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) - 1
           AS stock_return
FROM current_bars WHERE close_price > 0 QUALIFY stock_return IS NOT NULL
