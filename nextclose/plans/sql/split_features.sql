-- The direction features with each index's chronological split.
-- uses: classification_features
SELECT *, 5 * row_number() OVER (w ORDER BY trade_date) <= 4 * count(*) OVER w AS is_train
FROM classification_features WINDOW w AS (PARTITION BY index_code)
