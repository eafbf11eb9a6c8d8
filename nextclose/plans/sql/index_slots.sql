-- The first twenty entries of each index's ticker list.
SELECT * FROM (
    SELECT index_code, generate_subscripts(tickers, 1)::INTEGER AS slot, unnest(tickers) AS ticker
    FROM index_catalog)
WHERE slot <= 20
