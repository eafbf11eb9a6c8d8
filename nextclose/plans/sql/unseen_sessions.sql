-- Each stored model's feature rows after its training.
-- uses: regression_features, classification_features
SELECT model_id, if(isfinite(base_score), base_score, 0) AS base_score, inputs.*
FROM saved_models JOIN (
    SELECT 'return' AS model_kind, * FROM regression_features
    UNION ALL BY NAME
    SELECT 'direction' AS model_kind, * FROM classification_features
) inputs USING (index_code, model_kind)
WHERE trade_date > trained_through
