-- uses: slot_bars
WITH cells AS (
    SELECT index_code, trade_date, count(*)::INTEGER AS used_slots,
           5 * count(*) - count(open_price) - count(high_price) - count(low_price)
               - count(close_price) - count(volume) AS missing
    FROM (SELECT DISTINCT index_code, trade_date FROM slot_bars)
    JOIN (SELECT DISTINCT index_code, slot FROM slot_bars) USING (index_code)
    LEFT JOIN slot_bars USING (index_code, trade_date, slot)
    GROUP BY index_code, trade_date)
SELECT index_code, count(*) AS row_count, min(trade_date) AS first_date,
       max(trade_date) AS last_date, used_slots, 1 + 5 * used_slots AS column_count,
       sum(missing)::BIGINT AS missing_cells, count(*) FILTER (missing > 0) AS incomplete_rows
FROM cells GROUP BY index_code, used_slots
