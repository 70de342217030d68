SELECT symbol, trade_id, count(*) AS n_rows, count(DISTINCT price) AS n_prices
FROM {{staged_trades}}
WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
GROUP BY symbol, trade_id
HAVING count(*) > 1
