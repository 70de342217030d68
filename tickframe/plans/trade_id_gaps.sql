SELECT symbol, id_before, id_after, id_after - id_before - 1 AS n_missing FROM (
  SELECT symbol, trade_id AS id_before, lead(trade_id) OVER (PARTITION BY symbol ORDER BY trade_id) AS id_after
  FROM {{clean_trades}}
) WHERE id_after - id_before > 1
