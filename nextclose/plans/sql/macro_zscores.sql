-- uses: current_macro
SELECT series, obs_date, obs_value,
       if(max(x) OVER w = min(x) OVER w, x, (x - avg(x) OVER w) / stddev_pop(x) OVER w) AS zscore
FROM (SELECT *, obs_value - max(obs_value) OVER (PARTITION BY series) AS x FROM current_macro)
WINDOW w AS (PARTITION BY series)
