WITH s AS (
  SELECT symbol, trade_id, price,
    coalesce(symbol IS NOT NULL AND trade_id IS NOT NULL AND price > 0 AND qty > 0, false) AS ok
  FROM {{staged_trades}}
), rows AS (
  SELECT symbol, count(*) AS raw_rows, count_if(NOT ok) AS invalid_rows FROM s GROUP BY symbol
), k AS (
  SELECT symbol, trade_id, count(*) AS n, count(DISTINCT price) AS prices FROM s WHERE ok GROUP BY symbol, trade_id
), keys AS (
  SELECT symbol, count(*) AS clean_trades, count_if(n > 1) AS repeated_keys, count_if(prices > 1) AS corrected_keys
  FROM k GROUP BY symbol
)
SELECT r.symbol, r.raw_rows, r.invalid_rows,
  coalesce(keys.clean_trades, 0) AS clean_trades,
  coalesce(keys.repeated_keys, 0) AS repeated_keys,
  coalesce(keys.corrected_keys, 0) AS corrected_keys
FROM rows r LEFT JOIN keys ON r.symbol IS NOT DISTINCT FROM keys.symbol
