-- uses: split_features
SELECT index_code, trade_date,
       list_filter([
           <macro>_lag1,
           <macro>_pct_change,
           target_mean3, target_std3, index_close_lag1, gdp_updated,
           s<slot>_return_lag1,
       ], lambda x: x IS NOT NULL) AS features,
       direction, is_train
FROM split_features
