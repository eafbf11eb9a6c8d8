-- uses: stock_returns, published_macro
SELECT * FROM (
    SELECT ticker, trade_date, stock_return, lag(stock_return) OVER w AS return_lag1,
           if(count(*) OVER last3 = 3, avg(stock_return) OVER last3, NULL) AS return_mean3,
           stddev_samp(stock_return) OVER last3 AS return_std3,
           <macro>,
           lead(stock_return) OVER w AS target_return, (target_return > 0)::INTEGER AS direction
    FROM stock_returns LEFT JOIN published_macro USING (trade_date)
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date), last3 AS (w ROWS 2 PRECEDING))
WHERE COLUMNS(*) IS NOT NULL
