-- uses: distinct_ticks
WITH sourced AS (
    SELECT *,
           last_value(if(price IS NULL, NULL, tick_id) IGNORE NULLS) OVER (
               PARTITION BY ticker ORDER BY tick_time, tick_id) AS earlier,
           last_value(if(price IS NULL, NULL, tick_id) IGNORE NULLS) OVER (
               PARTITION BY ticker ORDER BY tick_time DESC, tick_id DESC) AS later
    FROM distinct_ticks)
SELECT t.tick_id, t.ticker, t.tick_time, source.price AS filled_price,
       CASE WHEN t.price IS NOT NULL THEN 'observed' WHEN earlier IS NOT NULL THEN 'forward'
            WHEN later IS NOT NULL THEN 'backward' ELSE 'none' END AS fill_kind,
       source.tick_id AS source_tick_id
FROM sourced t LEFT JOIN distinct_ticks source ON source.tick_id = coalesce(earlier, later)
