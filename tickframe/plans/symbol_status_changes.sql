WITH seq AS (
  SELECT snapshot_id, taken_ts, lag(snapshot_id) OVER (ORDER BY taken_ts, snapshot_id) AS prev_id
  FROM symbol_snapshots
), l AS (SELECT snapshot_id, symbol, status FROM {{listed_symbols}}),
now AS (SELECT seq.snapshot_id, seq.taken_ts, l.symbol, l.status FROM seq JOIN l USING (snapshot_id) WHERE seq.prev_id IS NOT NULL),
before AS (SELECT seq.snapshot_id, seq.taken_ts, l.symbol, l.status FROM seq JOIN l ON l.snapshot_id = seq.prev_id)
SELECT coalesce(now.snapshot_id, before.snapshot_id) AS snapshot_id,
  coalesce(now.taken_ts, before.taken_ts) AS taken_ts,
  coalesce(now.symbol, before.symbol) AS symbol,
  before.status AS old_status, now.status AS new_status
FROM now FULL OUTER JOIN before ON now.snapshot_id = before.snapshot_id AND now.symbol = before.symbol
WHERE now.symbol IS NULL OR before.symbol IS NULL OR now.status IS DISTINCT FROM before.status
