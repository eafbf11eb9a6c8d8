-- uses: distinct_ticks
SELECT tick_id, row_number() OVER (ORDER BY tick_time, tick_id) - 1 AS row_no,
       ticker, tick_time, price, volume
FROM distinct_ticks
