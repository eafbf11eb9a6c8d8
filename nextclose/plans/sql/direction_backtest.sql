-- uses: direction_calls
WITH grown AS (
    SELECT run_id, index_code, trade_date, predicted_direction AS "position",
           if(predicted_direction = 1, actual_return, 0) AS strategy_return,
           product(1 + strategy_return) OVER account AS equity,
           product(1 + actual_return) OVER account AS hold_equity,
           predicted_direction != lag(predicted_direction, 1, 0) OVER account AS trades
    FROM direction_calls WINDOW account AS (PARTITION BY run_id, index_code ORDER BY trade_date))
SELECT * EXCLUDE (trades), 1 - equity / greatest(1, max(equity) OVER so_far) AS drawdown,
       count(*) FILTER (trades) OVER so_far AS trade_count
FROM grown WINDOW so_far AS (PARTITION BY run_id, index_code ORDER BY trade_date)
