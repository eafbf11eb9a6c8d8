-- The last release of each macro figure, with NaN and infinities as null.
-- uses: scan_macro
SELECT series, obs_date, obs_value FROM scan_macro
