SELECT * REPLACE (if(isfinite(obs_value), obs_value, NULL) AS obs_value)
FROM macro_observations
QUALIFY row_number() OVER (PARTITION BY series, obs_date ORDER BY released_on DESC, obs_id DESC) = 1
