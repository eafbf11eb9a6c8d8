WITH releases AS (
    SELECT series, obs_date, released_on, if(isfinite(obs_value), obs_value, NULL) AS obs_value
    FROM macro_observations
    QUALIFY row_number() OVER (PARTITION BY series, obs_date, released_on ORDER BY obs_id DESC) = 1),
versions AS (
    SELECT * FROM releases WINDOW w AS (PARTITION BY series, obs_date ORDER BY released_on)
    QUALIFY row_number() OVER w = 1 OR obs_value IS DISTINCT FROM lag(obs_value) OVER w)
SELECT series, obs_date, (row_number() OVER w)::INTEGER AS version_no, obs_value,
       released_on AS valid_from, lead(released_on) OVER w AS valid_to,
       valid_to IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY series, obs_date ORDER BY released_on)
