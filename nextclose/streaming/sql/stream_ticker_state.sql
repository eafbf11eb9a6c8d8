-- uses: distinct_ticks
SELECT ticker, last_time, p[1] AS last_price, p[1] / p[2] - 1 AS last_return,
       p[2] / p[3] - 1 AS return_lag1, (p[1] + p[2] + p[3]) / 3 AS price_mean3,
       if(len(p) >= 3, list_stddev_samp(p[:3]), NULL) AS price_std3
FROM (SELECT ticker, max(tick_time) AS last_time,
             list(price ORDER BY tick_time DESC, tick_id DESC) AS p
      FROM distinct_ticks WHERE price > 0 GROUP BY ticker)
