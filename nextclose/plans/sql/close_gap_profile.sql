-- uses: panel_with_target, slot_bars
WITH closes AS (
    SELECT index_code, trade_date, slot
    FROM slot_bars SEMI JOIN panel_with_target USING (index_code, trade_date)
    WHERE close_price IS NOT NULL),
sessions AS (
    SELECT index_code,
           (SELECT count(DISTINCT slot) FROM closes WHERE index_code = day.index_code) AS used,
           (SELECT count(*) FROM closes
            WHERE index_code = day.index_code AND trade_date = day.trade_date) AS present
    FROM panel_with_target day)
SELECT index_code, count(*) AS row_count, max(used)::INTEGER AS column_count,
       sum(used - present)::BIGINT AS null_cells, count(*) FILTER (present < used) AS incomplete_rows
FROM sessions GROUP BY index_code
