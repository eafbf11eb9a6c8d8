-- uses: current_macro
WITH known AS (
    SELECT series, as_of_date, obs_date, obs_value, released_on
    FROM (SELECT max(trade_date) AS as_of_date FROM index_levels GROUP BY last_day(trade_date))
    JOIN macro_observations ON released_on < as_of_date
    QUALIFY row_number() OVER (
        PARTITION BY series, as_of_date, obs_date ORDER BY released_on DESC, obs_id DESC) = 1)
SELECT known.*, current_macro.obs_value AS final_value
FROM known JOIN current_macro USING (series, obs_date) WHERE isfinite(known.obs_value)
QUALIFY row_number() OVER (PARTITION BY series, as_of_date ORDER BY obs_date DESC) = 1
