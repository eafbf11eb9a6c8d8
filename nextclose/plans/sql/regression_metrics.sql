-- uses: actual_vs_predicted
SELECT run_id, count(*) AS row_count, sqrt(avg(miss * miss)) AS rmse,
       if(min(actual_return) = max(actual_return), (max(abs(miss)) = 0)::DOUBLE,
          1 - sum(miss * miss) / sum(deviation * deviation)) AS r2
FROM (SELECT *, actual_return - predicted_return AS miss,
             actual_return - avg(actual_return) OVER (PARTITION BY run_id) AS deviation
      FROM actual_vs_predicted WHERE predicted_return IS NOT NULL)
GROUP BY run_id
