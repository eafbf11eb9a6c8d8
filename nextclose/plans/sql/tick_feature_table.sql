-- uses: tick_gap_fill
WITH returns AS (
    SELECT *, filled_price / nullif(
               lag(filled_price) OVER (PARTITION BY ticker ORDER BY tick_time, tick_id), 0) - 1 AS r
    FROM tick_gap_fill),
kept AS (
    SELECT *, filled_price AS p, lag(r) OVER w AS return_lag1, avg(r) OVER last3 AS return_mean3,
           stddev_samp(r) OVER last3 AS return_std3, lead(r) OVER w AS target_return
    FROM returns
    WINDOW w AS (PARTITION BY ticker ORDER BY tick_time, tick_id), last3 AS (w ROWS 2 PRECEDING)
    QUALIFY count(r) OVER last3 = 3 AND target_return IS NOT NULL)
SELECT tick_id, ticker, tick_time,
       if(min(p) OVER w = max(p) OVER w, 0, (p - favg(p) OVER w) / stddev_pop(p) OVER w)
           AS price_zscore,
       return_lag1, return_mean3, return_std3, target_return,
       (target_return > 0)::INTEGER AS direction
FROM kept WINDOW w AS (PARTITION BY ticker)
