-- uses: direction_calls
SELECT run_id, row_number() OVER w - 1 AS observation_no, index_code, trade_date, direction,
       predicted_direction, avg(is_correct::INTEGER) OVER w AS running_accuracy
FROM direction_calls WINDOW w AS (PARTITION BY run_id ORDER BY trade_date, index_code)
