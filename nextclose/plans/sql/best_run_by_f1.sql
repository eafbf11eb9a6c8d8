-- uses: direction_calls
SELECT *, count(*) OVER (PARTITION BY index_code) AS run_count
FROM (SELECT index_code, run_id,
             coalesce(2 * sum(direction * predicted_direction)
                      / nullif(sum(direction + predicted_direction), 0), 0) AS f1,
             count(*) AS row_count
      FROM direction_calls GROUP BY index_code, run_id)
QUALIFY row_number() OVER (PARTITION BY index_code ORDER BY f1 DESC, row_count DESC, run_id) = 1
