-- uses: direction_calls
SELECT run_id, count(*) AS row_count, avg(is_correct::INTEGER) AS accuracy,
       avg(direction) AS always_up_accuracy,
       avg(-ln(least(greatest(if(direction = 1, up_probability, 1 - up_probability), 1e-15),
                     1 - 1e-15))) AS log_loss
FROM direction_calls GROUP BY run_id
