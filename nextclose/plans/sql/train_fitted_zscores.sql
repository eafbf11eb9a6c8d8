-- uses: current_bars
WITH split AS (
    SELECT ticker, trade_date, close_price,
           5 * row_number() OVER (w ORDER BY trade_date) <= 4 * count(*) OVER w AS is_train
    FROM current_bars WHERE close_price IS NOT NULL WINDOW w AS (PARTITION BY ticker)),
fitted AS (
    SELECT ticker, favg(close_price) AS mean,
           if(min(close_price) = max(close_price), 1, stddev_pop(close_price)) AS spread
    FROM split WHERE is_train GROUP BY ticker)
SELECT split.*, (close_price - mean) / spread AS zscore FROM split LEFT JOIN fitted USING (ticker)
