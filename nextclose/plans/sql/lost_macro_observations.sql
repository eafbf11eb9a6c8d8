-- uses: panel_with_target, macro_grid
WITH grid AS (
    SELECT obs_date, lead(obs_date, 1, DATE '9999-12-31') OVER (ORDER BY obs_date) AS next_obs_date
    FROM macro_grid),
sessions AS (
    SELECT index_code, trade_date, min(trade_date) OVER (PARTITION BY index_code) AS first_session
    FROM panel_with_target)
SELECT index_code, obs_date, min(trade_date) AS next_trade_date,
       count(*) FILTER (trade_date < next_obs_date) AS affected_sessions
FROM grid JOIN sessions ON obs_date BETWEEN first_session AND trade_date
GROUP BY index_code, obs_date HAVING min(trade_date) > obs_date
