-- uses: panel_with_target, macro_grid
WITH joined AS (
    SELECT panel_with_target.*, macro_grid.* EXCLUDE (obs_date)
    FROM panel_with_target LEFT JOIN macro_grid ON obs_date = trade_date),
carried AS (
    SELECT last_value(COLUMNS('(.*)') IGNORE NULLS) OVER (
        PARTITION BY index_code ORDER BY trade_date) AS '\1'
    FROM joined)
SELECT last_value(COLUMNS('(.*)') IGNORE NULLS) OVER (
    PARTITION BY index_code ORDER BY trade_date DESC) AS '\1'
FROM carried
