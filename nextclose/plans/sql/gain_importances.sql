WITH means AS (
    SELECT model_id, feature, count(gain) AS split_count, coalesce(avg(gain), 0) AS mean_gain
    FROM (SELECT model_id, unnest(list_distinct(features)) AS feature FROM saved_models)
    LEFT JOIN (SELECT * FROM tree_nodes WHERE isfinite(gain) AND gain >= 0) USING (model_id, feature)
    WHERE feature IS NOT NULL GROUP BY model_id, feature)
SELECT model_id, feature, split_count,
       coalesce(mean_gain / nullif(sum(mean_gain) OVER (PARTITION BY model_id), 0), 0) AS importance
FROM means
