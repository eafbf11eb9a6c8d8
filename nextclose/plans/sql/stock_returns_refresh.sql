-- uses: stock_returns
WITH old_bars AS (
    SELECT * FROM stock_bars WHERE fetched_at < TIMESTAMP '2024-12-01'
    QUALIFY row_number() OVER (
        PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, bar_id DESC) = 1),
old_returns AS (
    SELECT ticker, trade_date,
           close_price / lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) - 1
               AS old_return
    FROM old_bars WHERE isfinite(close_price) AND close_price > 0 QUALIFY old_return IS NOT NULL)
SELECT ticker, trade_date,
       CASE WHEN old_return IS NULL THEN 'insert' WHEN stock_return IS NULL THEN 'delete'
            ELSE 'update' END AS change_kind,
       old_return, stock_return AS new_return
FROM old_returns FULL JOIN stock_returns USING (ticker, trade_date)
WHERE coalesce(abs(old_return - stock_return) > 1e-12, true)
