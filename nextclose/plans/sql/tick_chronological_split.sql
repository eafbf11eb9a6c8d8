-- uses: distinct_ticks
SELECT tick_id, ticker, tick_time, row_no, row_no < train_rows AS is_train,
       if(row_no < train_rows, NULL, row_no - train_rows) AS test_row_no
FROM (SELECT *, row_number() OVER (w ORDER BY tick_time, tick_id) - 1 AS row_no,
             (4 * count(*) OVER w) // 5 AS train_rows
      FROM distinct_ticks WINDOW w AS (PARTITION BY ticker))
