SELECT DISTINCT bar_id, ticker, trade_date,
       CASE WHEN volume IS NULL OR NOT coalesce(
                isfinite(open_price) AND isfinite(high_price)
                AND isfinite(low_price) AND isfinite(close_price), false) THEN 'missing_value'
            WHEN open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0
                THEN 'price_not_positive'
            WHEN volume < 0 THEN 'negative_volume'
            WHEN open_price NOT BETWEEN low_price AND high_price
                OR close_price NOT BETWEEN low_price AND high_price THEN 'bad_range'
       END AS reason
FROM stock_bars WHERE reason IS NOT NULL
