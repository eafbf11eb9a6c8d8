-- uses: distinct_ticks
SELECT *, lag(tick_return) OVER w AS return_lag1, lead(tick_return) OVER w AS forward_return
FROM (SELECT tick_id, ticker, tick_time, price,
             lag(price) OVER (PARTITION BY ticker ORDER BY tick_time, tick_id) AS price_lag1,
             price / nullif(price_lag1, 0) - 1 AS tick_return
      FROM distinct_ticks)
WINDOW w AS (PARTITION BY ticker ORDER BY tick_time, tick_id)
