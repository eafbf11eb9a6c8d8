-- The return features in both modes.
-- uses: session_features
WITH kept AS (
    SELECT *, 5 * row_number() OVER (w ORDER BY trade_date) <= 4 * count(*) OVER w AS is_train
    FROM session_features WHERE fedfunds_ma3 + unemployment_ma3 + cpi_std3 IS NOT NULL
    WINDOW w AS (PARTITION BY point_in_time, index_code)),
raw AS (
    SELECT point_in_time, index_code, trade_date, feature, x,
           if(is_train OR NOT point_in_time, x, NULL) AS fitted
    FROM kept UNPIVOT (x FOR feature IN (
        <macro>_lag1,
        fedfunds_ma3, unemployment_ma3, cpi_std3))),
scaled AS (
    SELECT *, if(min(fitted) OVER w = max(fitted) OVER w, x - min(fitted) OVER w,
                 (x - avg(fitted) OVER w) / stddev_pop(fitted) OVER w) AS z
    FROM raw WINDOW w AS (PARTITION BY point_in_time, index_code, feature)),
scores AS (
    SELECT point_in_time, index_code, trade_date, map(list(feature), list(z)) AS z
    FROM scaled WHERE z IS NOT NULL GROUP BY ALL)
SELECT point_in_time, index_code, trade_date, target_return,
       z['<macro>_lag1'] AS <macro>_lag1,
       z['fedfunds_ma3'] AS fedfunds_ma3, z['unemployment_ma3'] AS unemployment_ma3,
       z['cpi_std3'] AS cpi_std3, target_mean3, target_std3, gdp_updated,
       s<slot>_return_lag1,
       is_train
FROM kept JOIN scores USING (point_in_time, index_code, trade_date)
