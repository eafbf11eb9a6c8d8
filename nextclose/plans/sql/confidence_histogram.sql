-- uses: direction_calls
WITH spans AS (
    SELECT run_id, if(min(up_probability) = max(up_probability), 0.5, 0) AS padding,
           min(up_probability) - padding AS low, max(up_probability) + padding AS high
    FROM direction_calls GROUP BY run_id),
bins AS (
    SELECT run_id, bin_no, low + (bin_no - 1) * (high - low) / 20 AS bin_low,
           low + bin_no * (high - low) / 20 AS bin_high
    FROM (SELECT *, unnest(range(1, 21))::INTEGER AS bin_no FROM spans))
SELECT bins.run_id, bin_no, bin_low, bin_high, count(*) FILTER (is_correct) AS correct_count,
       count(*) FILTER (NOT is_correct) AS wrong_count
FROM bins LEFT JOIN direction_calls calls ON calls.run_id = bins.run_id
    AND (bin_no = 1 OR up_probability >= bin_low - 1e-12)
    AND (bin_no = 20 OR up_probability < bin_high - 1e-12)
GROUP BY ALL
