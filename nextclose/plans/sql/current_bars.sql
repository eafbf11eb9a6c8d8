-- The last delivery of each daily bar, with NaN and infinities as null.
SELECT bar_id, ticker, trade_date,
       if(isfinite(open_price), open_price, NULL) AS open_price,
       if(isfinite(high_price), high_price, NULL) AS high_price,
       if(isfinite(low_price), low_price, NULL) AS low_price,
       if(isfinite(close_price), close_price, NULL) AS close_price,
       volume, fetched_at
FROM stock_bars
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, bar_id DESC) = 1
