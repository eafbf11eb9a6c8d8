-- uses: regression_features, classification_features
WITH widths(dataset, column_count) AS (VALUES
    ('price_panel', 102),
    ('index_target', 4),
    ('panel_with_target', 104),
    ('macro_grid', 7),
    ('modeling_dataset', 110),
    ('regression_features', 35),
    ('classification_features', 40)),
dataset_rows(dataset, day, cells) AS (
    SELECT 'price_panel', trade_date, [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM price_panel
    UNION ALL
    SELECT 'index_target', trade_date, [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM index_target
    UNION ALL
    SELECT 'panel_with_target', trade_date, [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM panel_with_target
    UNION ALL
    SELECT 'macro_grid', obs_date, [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM macro_grid
    UNION ALL
    SELECT 'modeling_dataset', trade_date, [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM modeling_dataset
    UNION ALL
    SELECT 'regression_features', trade_date, [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM regression_features
    UNION ALL
    SELECT 'classification_features', trade_date, [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM classification_features)
SELECT dataset, count(day) AS row_count, column_count,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
       min(day) AS first_date, max(day) AS last_date
FROM widths LEFT JOIN dataset_rows USING (dataset) GROUP BY dataset, column_count
