-- uses: panel_headers, panel_cells
WITH cells AS (
    SELECT *, cell NOT IN ('', 'NaN', 'null', '#N/A') AS is_value
    FROM (SELECT file_id, generate_subscripts(header, 1)::INTEGER AS column_no,
                 unnest(header) AS column_name
          FROM panel_headers WHERE is_usable)
    LEFT JOIN panel_cells USING (file_id, column_no, column_name))
SELECT file_id, column_no, column_name,
       CASE WHEN column_no = 1 THEN 'date'
            WHEN ends_with(column_name, '_Open') THEN 'open'
            WHEN ends_with(column_name, '_High') THEN 'high'
            WHEN ends_with(column_name, '_Low') THEN 'low'
            WHEN ends_with(column_name, '_Close') THEN 'close'
            WHEN ends_with(column_name, '_Volume') THEN 'volume' ELSE 'other' END AS family,
       count(*) FILTER (NOT is_value) AS missing_count, count(*) FILTER (is_value) AS value_count,
       CASE WHEN column_no = 1 THEN 'date' WHEN value_count = 0 THEN 'empty'
            WHEN bool_and(is_decimal AND NOT contains(cell, '.')) FILTER (is_value) THEN 'integer'
            WHEN bool_and(is_decimal) FILTER (is_value) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM cells GROUP BY file_id, column_no, column_name
