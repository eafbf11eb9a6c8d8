-- One row per session and non-null direction feature.
-- uses: split_features
UNPIVOT split_features
ON COLUMNS(* EXCLUDE (index_code, trade_date, target_return, direction, is_train))
INTO NAME feature VALUE x
