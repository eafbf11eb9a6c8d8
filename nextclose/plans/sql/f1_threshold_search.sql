-- uses: direction_calls
WITH scored AS (
    SELECT run_id, up_probability AS threshold,
           2 * sum(direction) OVER above / (count(*) OVER above + sum(direction) OVER run) AS f1,
           coalesce(2 * sum(direction * predicted_direction) OVER run
                    / nullif(sum(direction + predicted_direction) OVER run, 0), 0) AS default_f1
    FROM direction_calls
    WINDOW run AS (PARTITION BY run_id), above AS (run ORDER BY up_probability DESC))
SELECT run_id, threshold AS best_threshold, f1 AS best_f1, default_f1 FROM scored
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold DESC) = 1
