-- uses: distinct_ticks
SELECT tick_id, ticker, tick_time,
       if(count(price) OVER w = 3, avg(price) OVER w, NULL) AS price_mean3,
       if(count(price) OVER w = 3, stddev_samp(price) OVER w, NULL) AS price_std3
FROM distinct_ticks
WINDOW w AS (PARTITION BY ticker ORDER BY tick_time, tick_id ROWS 2 PRECEDING)
