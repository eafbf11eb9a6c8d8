-- uses: regression_features
SELECT index_code, trade_date, indicator, indicator_value, target_return
FROM regression_features UNPIVOT (indicator_value FOR indicator IN (
    fedfunds_lag1, cpi_lag1, unemployment_lag1, gdp_lag1, tenyear_lag1, m2_lag1))
