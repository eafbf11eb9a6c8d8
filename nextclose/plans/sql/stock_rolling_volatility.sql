-- uses: current_bars
SELECT *, if(count(stock_return) OVER w = 3, avg(stock_return) OVER w, NULL) AS return_mean3,
       if(count(stock_return) OVER w = 3, stddev_samp(stock_return) OVER w, NULL) AS return_std3
FROM (SELECT ticker, trade_date,
             close_price / nullif(lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date), 0)
                 - 1 AS stock_return
      FROM current_bars)
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS 2 PRECEDING)
