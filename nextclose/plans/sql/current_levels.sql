-- The last delivery of each index close, with NaN and infinities as null.
-- uses: scan_index
SELECT index_code, trade_date, close_price AS index_close FROM scan_index
