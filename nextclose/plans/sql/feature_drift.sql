-- uses: feature_values
WITH trained AS (
    SELECT index_code, feature, avg(x) AS train_mean, min(x) AS train_min, max(x) AS train_max
    FROM feature_values WHERE is_train GROUP BY ALL)
SELECT index_code, feature, train_mean, train_min, train_max, avg(x) AS test_mean,
       avg((x < train_min - 1e-9 OR x > train_max + 1e-9)::INTEGER) AS share_outside
FROM feature_values JOIN trained USING (index_code, feature) WHERE NOT is_train GROUP BY ALL
