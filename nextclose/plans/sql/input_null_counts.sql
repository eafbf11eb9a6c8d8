WITH raw(table_name, row_no, column_name, cell) AS (
    SELECT 'stock_bars', * FROM (
        SELECT row_number() OVER () AS n, COLUMNS(*)::VARCHAR FROM stock_bars
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (n))))
    UNION ALL
    SELECT 'index_levels', * FROM (
        SELECT row_number() OVER () AS n, COLUMNS(*)::VARCHAR FROM index_levels
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (n))))
    UNION ALL
    SELECT 'macro_observations', * FROM (
        SELECT row_number() OVER () AS n, COLUMNS(*)::VARCHAR FROM macro_observations
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (n))))
    UNION ALL
    SELECT 'price_ticks', * FROM (
        SELECT row_number() OVER () AS n, COLUMNS(*)::VARCHAR FROM price_ticks
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (n))))),
cells AS (
    SELECT *, regexp_matches(column_name, 'price$|value$')
              AND cell IN ('nan', '-nan', 'inf', '-inf') AS is_non_finite
    FROM raw),
incomplete AS (
    SELECT table_name,
           count(DISTINCT row_no) FILTER (cell IS NULL OR is_non_finite) AS incomplete_rows
    FROM cells GROUP BY table_name)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (is_non_finite) AS non_finite_count, incomplete_rows
FROM cells JOIN incomplete USING (table_name) GROUP BY ALL
