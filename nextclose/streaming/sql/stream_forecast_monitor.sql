-- uses: actual_vs_predicted
SELECT run_id, date_trunc('month', trade_date)::DATE AS month_start,
       count(predicted_return) AS return_count,
       sqrt(avg(pow(actual_return - predicted_return, 2))) AS rmse,
       count(up_probability) AS direction_count, avg(is_correct::INTEGER) AS accuracy
FROM actual_vs_predicted GROUP BY 1, 2
