-- uses: macro_missing_timeline, current_macro
WITH sourced AS (
    SELECT series, obs_date,
           coalesce(max(if(is_missing = 0, obs_date, NULL)) OVER (w ORDER BY obs_date),
                    min(if(is_missing = 0, obs_date, NULL)) OVER w) AS source_date
    FROM macro_missing_timeline WINDOW w AS (PARTITION BY series))
SELECT s.series, s.obs_date, obs_value,
       CASE sign(source_date - s.obs_date) WHEN 0 THEN 'observed' WHEN -1 THEN 'forward'
            ELSE 'backward' END AS fill_kind,
       source_date
FROM sourced s JOIN current_macro m ON m.series = s.series AND m.obs_date = source_date
