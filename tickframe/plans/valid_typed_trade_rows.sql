SELECT * FROM {{typed_trade_rows}}
WHERE symbol IS NOT NULL AND trade_id IS NOT NULL AND price > 0 AND qty > 0
