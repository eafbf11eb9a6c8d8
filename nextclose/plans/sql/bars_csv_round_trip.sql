-- uses: current_bars
SELECT * EXCLUDE (bar_id, fetched_at) FROM current_bars
