-- uses: panel_schema_inference, panel_lines
WITH leftmost AS (
    SELECT * FROM panel_schema_inference
    QUALIFY column_no = min(column_no) OVER (PARTITION BY file_id, column_name)),
last_lines AS (
    SELECT * FROM panel_lines WHERE trade_date IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_id, trade_date)),
cells AS (
    SELECT file_id, trade_date, column_name AS feature,
           try_cast(nullif(fields[column_no], 'NaN') AS DOUBLE) AS cell
    FROM leftmost JOIN last_lines USING (file_id) WHERE inferred_type IN ('integer', 'double')),
filled AS (
    SELECT file_id, trade_date, feature, coalesce(
        last_value(cell IGNORE NULLS) OVER (PARTITION BY file_id, feature ORDER BY trade_date),
        last_value(cell IGNORE NULLS) OVER (PARTITION BY file_id, feature ORDER BY trade_date DESC)
    ) AS x FROM cells),
changes AS (
    SELECT file_id, trade_date, feature[:-7] || '_Return' AS name,
           x / nullif(lag(x) OVER (PARTITION BY file_id, feature ORDER BY trade_date), 0) - 1 AS y
    FROM filled WHERE ends_with(feature, '_Close')),
derived AS (
    SELECT file_id, trade_date, name AS feature, y AS x FROM changes
    UNION ALL
    SELECT file_id, trade_date, name || '_lag1',
           lag(y) OVER (PARTITION BY file_id, name ORDER BY trade_date)
    FROM changes)
SELECT file_id, trade_date, feature, x AS feature_value
FROM (FROM derived UNION ALL FROM filled ANTI JOIN derived USING (file_id, feature))
QUALIFY bool_and(x IS NOT NULL) OVER (PARTITION BY file_id, trade_date)
    AND NOT regexp_matches(feature, '_(Open|High|Low|Close|Volume|Return)$')
