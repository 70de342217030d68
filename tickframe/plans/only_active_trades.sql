WITH snap AS (
  SELECT snapshot_id, taken_ts,
    lead(taken_ts) OVER (ORDER BY taken_ts, snapshot_id) AS next_ts
  FROM symbol_snapshots
), governing AS (
  SELECT * FROM snap WHERE next_ts IS NULL OR next_ts > taken_ts
), trading AS (
  SELECT DISTINCT snapshot_id, symbol FROM {{listed_symbols}} WHERE status = 'TRADING'
)
SELECT t.symbol, t.trade_id, t.event_ts, t.price, t.qty, g.snapshot_id
FROM {{clean_trades}} t
JOIN governing g ON t.event_ts >= g.taken_ts AND (g.next_ts IS NULL OR t.event_ts < g.next_ts)
JOIN trading tr ON tr.snapshot_id = g.snapshot_id AND tr.symbol = t.symbol
