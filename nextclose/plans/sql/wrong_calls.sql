-- uses: direction_calls
SELECT run_id, index_code, trade_date, predicted_direction, actual_return,
       if(predicted_direction = 1, up_probability, 1 - up_probability) AS confidence
FROM direction_calls WHERE predicted_direction != direction
