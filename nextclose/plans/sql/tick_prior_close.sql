-- uses: distinct_ticks, current_bars
SELECT tick_id, t.ticker, tick_time, price, trade_date AS prior_date, close_price AS prior_close,
       price / nullif(close_price, 0) - 1 AS pct_change
FROM distinct_ticks t
ASOF LEFT JOIN (SELECT * FROM current_bars WHERE close_price IS NOT NULL) b
    ON t.ticker = b.ticker AND tick_time::DATE > trade_date
