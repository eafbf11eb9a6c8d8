-- uses: direction_calls
SELECT run_id, is_correct, count(*) AS row_count, min(up_probability) AS min_probability,
       avg(up_probability) AS mean_probability, median(up_probability) AS median_probability,
       max(up_probability) AS max_probability,
       avg(greatest(up_probability, 1 - up_probability)) AS mean_confidence
FROM direction_calls GROUP BY run_id, is_correct
