-- The leaf value that each tree gives each unseen session; 0 if the walk meets a missing node.
-- uses: unseen_sessions
WITH RECURSIVE inputs AS (
    UNPIVOT unseen_sessions
    ON COLUMNS(* EXCLUDE (model_id, base_score, model_kind, index_code, trade_date))
    INTO NAME feature VALUE x),
visited AS (
    SELECT model_id, trade_date, tree_no, 1::BIGINT AS node_no
    FROM unseen_sessions JOIN (SELECT DISTINCT model_id, tree_no FROM tree_nodes) USING (model_id)
    UNION ALL
    SELECT model_id, trade_date, tree_no,
           2 * node_no + if(isfinite(threshold) AND x < threshold, 0, 1)
    FROM visited JOIN tree_nodes USING (model_id, tree_no, node_no)
    LEFT JOIN inputs USING (model_id, trade_date, feature)
    WHERE feature IS NOT NULL)
SELECT model_id, trade_date, tree_no,
       coalesce(max(leaf_value) FILTER (feature IS NULL AND isfinite(leaf_value)), 0) AS tree_yield
FROM visited LEFT JOIN tree_nodes USING (model_id, tree_no, node_no) GROUP BY ALL
