-- uses: current_bars
SELECT ticker, trade_date, bar_id,
       5 * count(*) OVER (ORDER BY trade_date) <= 4 * count(*) OVER () AS is_train
FROM current_bars
