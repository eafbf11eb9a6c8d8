-- uses: current_macro
SELECT series, obs_date, (obs_value IS NULL)::INTEGER AS is_missing
FROM (SELECT series, unnest((SELECT list(DISTINCT obs_date) FROM current_macro)) AS obs_date
      FROM (SELECT DISTINCT series FROM current_macro))
LEFT JOIN current_macro USING (series, obs_date)
