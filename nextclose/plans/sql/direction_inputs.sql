-- The direction features in both modes.
-- uses: session_features
SELECT point_in_time, index_code, trade_date, target_return, direction,
       <macro>_lag1,
       <macro>_pct_change,
       target_mean3, target_std3, index_close_lag1, gdp_updated,
       s<slot>_return_lag1,
FROM session_features
WHERE index_close_lag1 IS NOT NULL
  AND <macro>_pct_change IS NOT NULL
