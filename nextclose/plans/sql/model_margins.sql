-- The base score plus all trees' yields, for each unseen session.
-- uses: unseen_sessions, tree_yields
SELECT model_id, model_kind, trade_date, index_code, target_return, direction,
       any_value(base_score) + coalesce(sum(tree_yield), 0) AS margin
FROM unseen_sessions LEFT JOIN tree_yields USING (model_id, trade_date) GROUP BY ALL
