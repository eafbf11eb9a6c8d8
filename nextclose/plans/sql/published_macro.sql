-- The headline figures known before each date on which a stock or an index traded.
WITH known AS (
    SELECT trade_date, series, obs_date, obs_value
    FROM (SELECT trade_date FROM stock_bars UNION SELECT trade_date FROM index_levels)
    JOIN macro_observations ON released_on < trade_date
    WHERE series IN ('FedFunds', 'CPI', 'Unemployment', 'GDP', 'TenYear', 'M2')
    QUALIFY row_number() OVER (
        PARTITION BY trade_date, series, obs_date ORDER BY released_on DESC, obs_id DESC) = 1)
SELECT trade_date,
       arg_max(obs_value, obs_date) FILTER (series = '<Macro>') AS <macro>,
FROM known WHERE isfinite(obs_value) GROUP BY trade_date
