-- The logged forecasts that have a probability and an outcome.
-- uses: actual_vs_predicted
SELECT * FROM actual_vs_predicted WHERE up_probability IS NOT NULL
