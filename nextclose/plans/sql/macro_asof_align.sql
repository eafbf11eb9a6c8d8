-- uses: current_macro
WITH in_force AS (
    SELECT trade_date,
           arg_max(obs_value, obs_date) FILTER (series = '<Macro>') AS <macro>,
    FROM (SELECT DISTINCT trade_date FROM stock_bars) JOIN current_macro ON obs_date <= trade_date
    WHERE obs_value IS NOT NULL
      AND series IN ('FedFunds', 'CPI', 'Unemployment', 'GDP', 'TenYear', 'M2')
    GROUP BY trade_date)
SELECT * FROM (SELECT DISTINCT ticker, trade_date FROM stock_bars)
LEFT JOIN in_force USING (trade_date)
