-- uses: current_macro
SELECT series, obs_date, obs_value, value_lag1,
       obs_value / nullif(value_lag1, 0) - 1 AS pct_change,
       (obs_value + value_lag1 + value_lag2) / 3 AS ma3,
       if(ma3 IS NULL, NULL, list_stddev_samp([0, value_lag1 - obs_value, value_lag2 - obs_value]))
           AS std3,
       coalesce(obs_value != value_lag1, true)::INTEGER AS is_updated
FROM (SELECT *, lag(obs_value) OVER w AS value_lag1, lag(obs_value, 2) OVER w AS value_lag2
      FROM current_macro WINDOW w AS (PARTITION BY series ORDER BY obs_date))
