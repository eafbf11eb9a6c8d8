SELECT * REPLACE (if(isfinite(close_price), close_price, NULL) AS close_price)
FROM index_levels
QUALIFY row_number() OVER (
    PARTITION BY index_code, trade_date ORDER BY fetched_at DESC, level_id DESC) = 1
