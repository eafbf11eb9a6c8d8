-- uses: model_margins
SELECT model_id, trade_date, index_code, target_return AS actual_return, margin AS predicted_return
FROM model_margins WHERE model_kind = 'return'
