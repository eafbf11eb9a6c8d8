-- uses: current_bars
SELECT ticker, trade_date, bar_id, open_price, high_price, low_price, close_price, volume,
       fetched_at, first_fetched_at
FROM current_bars
JOIN (SELECT ticker, trade_date, min(fetched_at) AS first_fetched_at FROM stock_bars GROUP BY ALL)
USING (ticker, trade_date)
