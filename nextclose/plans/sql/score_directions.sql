-- uses: model_margins
SELECT model_id, trade_date, index_code, direction, 1 / (1 + exp(-margin)) AS up_probability,
       (margin > 0)::INTEGER AS predicted_direction
FROM model_margins WHERE model_kind = 'direction'
