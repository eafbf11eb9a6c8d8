-- uses: index_target
SELECT index_code, count(*) AS label_count,
       min(target_return) AS min_return, max(target_return) AS max_return,
       count(*) FILTER (target_return > 0) AS up_days,
       count(*) FILTER (target_return = 0) AS flat_days,
       count(*) FILTER (target_return < 0) AS down_days
FROM index_target GROUP BY index_code
