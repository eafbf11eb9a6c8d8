-- uses: current_macro
SELECT *, lead(obs_date) OVER w AS previous_date, lead(obs_value) OVER w AS previous_value,
       obs_value / nullif(previous_value, 0) - 1 AS pct_change
FROM current_macro WHERE obs_value IS NOT NULL
WINDOW w AS (PARTITION BY series ORDER BY obs_date DESC) QUALIFY row_number() OVER w = 1
