-- uses: current_bars
WITH histories AS (
    SELECT ticker, trade_date, count(DISTINCT bar_id) AS delivery_count,
           first(if(isfinite(close_price), close_price, NULL) ORDER BY fetched_at, bar_id)
               AS first_close
    FROM stock_bars GROUP BY ticker, trade_date)
SELECT ticker, trade_date, bar_id, close_price, volume, first_close, delivery_count,
       close_price IS DISTINCT FROM first_close AS is_restated
FROM current_bars JOIN histories USING (ticker, trade_date)
