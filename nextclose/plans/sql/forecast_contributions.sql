-- uses: regression_features, classification_features
WITH RECURSIVE inputs AS (
    UNPIVOT (SELECT 'return' AS model_kind, * FROM regression_features UNION ALL BY NAME
             SELECT 'direction' AS model_kind, * FROM classification_features)
    ON COLUMNS(* EXCLUDE (model_kind, index_code, trade_date)) INTO NAME feature VALUE x),
visited AS (
    SELECT model_id, model_kind, index_code, trade_date, tree_no, 1::BIGINT AS node_no
    FROM (SELECT DISTINCT model_kind, index_code, trade_date FROM inputs)
    JOIN saved_models USING (model_kind, index_code)
    JOIN (SELECT DISTINCT model_id, tree_no FROM tree_nodes) USING (model_id)
    UNION ALL
    SELECT model_id, model_kind, index_code, trade_date, tree_no,
           2 * node_no + if(isfinite(threshold) AND x < threshold, 0, 1)
    FROM visited JOIN tree_nodes USING (model_id, tree_no, node_no)
    LEFT JOIN inputs USING (model_kind, index_code, trade_date, feature)
    WHERE feature IS NOT NULL),
yields AS (
    SELECT model_id, trade_date, tree_no, node_no, feature,
           coalesce(max(leaf_value) FILTER (feature IS NULL AND isfinite(leaf_value))
                    OVER (PARTITION BY model_id, trade_date, tree_no), 0) AS tree_yield
    FROM visited LEFT JOIN tree_nodes USING (model_id, tree_no, node_no)),
means AS (
    SELECT *, avg(tree_yield) OVER (PARTITION BY model_id, tree_no, node_no) AS mean FROM yields),
credits AS (
    SELECT *, sum(mean) FILTER (node_no = 1) OVER (PARTITION BY model_id, trade_date) AS roots,
           lead(mean) OVER (PARTITION BY model_id, trade_date, tree_no ORDER BY node_no) - mean
               AS credit
    FROM means)
SELECT model_id, trade_date, feature, index_code, model_kind,
       any_value(if(isfinite(base_score), base_score, 0) + roots) AS baseline,
       sum(credit) AS contribution
FROM credits JOIN saved_models USING (model_id)
WHERE feature IS NOT NULL AND trade_date > trained_through GROUP BY ALL
