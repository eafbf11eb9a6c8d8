-- The bars of each index's slots within the study period.
-- uses: index_slots, current_bars
SELECT * FROM index_slots JOIN current_bars USING (ticker)
WHERE trade_date >= DATE '2015-08-01' AND trade_date < DATE '2024-12-31'
