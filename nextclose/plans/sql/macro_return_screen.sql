-- uses: current_macro, index_target
WITH market AS (
    SELECT last_day(trade_date) AS month_end, avg(target_return) AS y FROM index_target GROUP BY 1),
moves AS (
    SELECT series, last_day(last_day(obs_date) + 1) AS month_end,
           obs_value - lag(obs_value) OVER (PARTITION BY series ORDER BY obs_date) AS x
    FROM current_macro WHERE obs_value IS NOT NULL)
SELECT series, count(*) AS pair_count,
       if(count(*) >= 3 AND max(x) - min(x) >= 1e-9 AND max(y) - min(y) >= 1e-9, corr(x, y), NULL)
           AS correlation
FROM moves JOIN market USING (month_end) WHERE x IS NOT NULL GROUP BY series
