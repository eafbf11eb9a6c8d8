-- uses: distinct_ticks
SELECT ticker, tick_time::DATE AS trade_date,
       first(price ORDER BY tick_time, tick_id) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY tick_time, tick_id) AS close_price,
       coalesce(sum(volume), 0)::BIGINT AS volume, count(*) AS tick_count
FROM distinct_ticks WHERE price > 0 GROUP BY 1, 2
