-- uses: stream_index_labels
WITH forecasts AS (
    SELECT run_id, index_code, trade_date,
           if(isfinite(predicted_return), predicted_return, NULL) AS predicted_return,
           if(up_probability BETWEEN 0 AND 1, up_probability, NULL) AS up_probability
    FROM forecast_log
    QUALIFY row_number() OVER (
        PARTITION BY run_id, index_code, trade_date ORDER BY logged_at DESC, forecast_id DESC) = 1)
SELECT run_id, index_code, trade_date, target_return AS actual_return, predicted_return, direction,
       up_probability, (up_probability > 0.5)::INTEGER AS predicted_direction,
       predicted_direction = direction AS is_correct
FROM forecasts JOIN stream_index_labels USING (index_code, trade_date)
WHERE target_return IS NOT NULL
