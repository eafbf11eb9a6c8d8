-- Every feature of both models, before rows are dropped or scaled, in both modes.
-- uses: modeling_dataset, panel_with_target, published_macro
WITH sessions AS (
    SELECT false AS point_in_time, * FROM modeling_dataset
    UNION ALL BY NAME
    SELECT true AS point_in_time, index_code, trade_date, index_close, target_return,
           <macro>,
           last_value(s<slot>_close IGNORE NULLS) OVER w AS s<slot>_close,
    FROM panel_with_target LEFT JOIN published_macro USING (trade_date)
    WINDOW w AS (PARTITION BY index_code ORDER BY trade_date)),
derived AS (
    SELECT point_in_time, index_code, trade_date, target_return,
           (target_return > 0)::INTEGER AS direction,
           lag(<macro>) OVER w AS <macro>_lag1,
           <macro> / nullif(lag(<macro>) OVER w, 0) - 1 AS <macro>_pct_change,
           (lag(fedfunds, 2) OVER w + lag(fedfunds) OVER w + fedfunds) / 3 AS fedfunds_ma3,
           (lag(unemployment, 2) OVER w + lag(unemployment) OVER w + unemployment) / 3
               AS unemployment_ma3,
           if(count(cpi) OVER last3 = 3, stddev_samp(cpi) OVER last3, NULL) AS cpi_std3,
           if(point_in_time, list(target_return) OVER previous3, list(target_return) OVER last3)
               AS labels,
           lag(index_close) OVER w AS index_close_lag1,
           (gdp IS DISTINCT FROM lag(gdp) OVER w)::INTEGER AS gdp_updated,
           s<slot>_close, s<slot>_close / nullif(lag(s<slot>_close) OVER w, 0) - 1 AS s<slot>_return,
    FROM sessions
    WINDOW w AS (PARTITION BY point_in_time, index_code ORDER BY trade_date),
           last3 AS (w ROWS 2 PRECEDING),
           previous3 AS (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)),
lagged AS (
    SELECT *,
           if(len(labels) = 3, list_avg(labels), NULL) AS target_mean3,
           if(len(labels) = 3, list_stddev_samp(labels), NULL) AS target_std3,
           lag(s<slot>_return) OVER w AS s<slot>_return_lag1,
    FROM derived WINDOW w AS (PARTITION BY point_in_time, index_code ORDER BY trade_date))
SELECT * FROM lagged
WHERE target_mean3 IS NOT NULL
  AND <macro>_lag1 IS NOT NULL
  AND (point_in_time OR s<slot>_close IS NULL OR s<slot>_return + s<slot>_return_lag1 IS NOT NULL)
