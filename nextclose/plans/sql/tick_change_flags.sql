-- uses: distinct_ticks
SELECT tick_id, ticker, tick_time, is_changed,
       place - max(place * is_changed) OVER w AS ticks_since_change,
       max(if(is_changed = 1, tick_time, NULL)) OVER w AS changed_at
FROM (SELECT *, row_number() OVER w AS place,
             coalesce(price != lag(price) OVER w, true)::INTEGER AS is_changed
      FROM distinct_ticks WINDOW w AS (PARTITION BY ticker ORDER BY tick_time, tick_id))
WINDOW w AS (PARTITION BY ticker ORDER BY place)
