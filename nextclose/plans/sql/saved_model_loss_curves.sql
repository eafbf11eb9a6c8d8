-- uses: unseen_sessions, tree_yields
WITH forecasts AS (
    SELECT model_id, tree_no, model_kind, target_return, direction,
           base_score + sum(tree_yield) OVER (PARTITION BY model_id, trade_date ORDER BY tree_no)
               AS margin,
           1 / (1 + exp(-margin)) AS p
    FROM unseen_sessions JOIN tree_yields USING (model_id, trade_date))
SELECT model_id, tree_no, model_kind, count(*) AS row_count,
       if(model_kind = 'return', sqrt(avg(pow(target_return - margin, 2))),
          avg(-ln(least(greatest(if(direction = 1, p, 1 - p), 1e-15), 1 - 1e-15)))) AS loss
FROM forecasts GROUP BY model_id, tree_no, model_kind
