SELECT DISTINCT lower(symbol) AS symbol FROM {{listed_symbols}}
WHERE status = 'TRADING'
  AND snapshot_id = (SELECT snapshot_id FROM symbol_snapshots ORDER BY taken_ts DESC, snapshot_id DESC LIMIT 1)
