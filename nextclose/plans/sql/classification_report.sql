-- uses: direction_calls
WITH counts AS (
    SELECT run_id, label, count(*) FILTER (is_correct) AS hits,
           count(*) FILTER (predicted_direction = label) AS forecasts,
           count(*) FILTER (direction = label) AS support
    FROM (SELECT *, unnest(list_distinct([direction, predicted_direction])) AS label
          FROM direction_calls)
    GROUP BY run_id, label),
classes AS (
    SELECT run_id, label::VARCHAR AS label, if(forecasts = 0, 0, hits / forecasts) AS p,
           if(support = 0, 0, hits / support) AS r, if(p + r = 0, 0, 2 * p * r / (p + r)) AS f1,
           support
    FROM counts)
SELECT run_id, label, p AS "precision", r AS recall, f1, support FROM classes
UNION ALL
SELECT run_id, 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
       weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY run_id
