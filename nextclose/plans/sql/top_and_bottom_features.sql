-- uses: gain_importances
SELECT model_id, side,
       (row_number() OVER (PARTITION BY model_id, side
            ORDER BY if(side = 'top', -1, 1) * round(importance, 10), feature))::INTEGER AS rank_no,
       feature, importance
FROM (SELECT *, unnest(['top', 'bottom']) AS side FROM gain_importances)
QUALIFY rank_no <= 10
