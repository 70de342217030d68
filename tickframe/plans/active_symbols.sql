SELECT DISTINCT snapshot_id, taken_ts, lower(symbol) AS symbol FROM {{listed_symbols}} WHERE status = 'TRADING'
