-- Every tick once, with NaN and infinite prices as null.
SELECT DISTINCT tick_id, ticker, tick_time, if(isfinite(price), price, NULL) AS price, volume
FROM price_ticks
