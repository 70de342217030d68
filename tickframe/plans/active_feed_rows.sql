-- Accepted deliveries of symbols that were TRADING in the symbol list that held when they were received.
WITH lists AS (
  SELECT snapshot_id, taken_ts, lead(taken_ts) OVER (ORDER BY taken_ts, snapshot_id) AS next_ts FROM symbol_snapshots
), trading AS (
  SELECT DISTINCT snapshot_id, lower(symbol) AS symbol FROM {{listed_symbols}} WHERE status = 'TRADING'
)
SELECT
  'raw_' || CASE subscription WHEN 'trades-sub' THEN 'trades' WHEN 'candles-sub' THEN 'candles'
    WHEN 'orderbook-sub' THEN 'orderbook' WHEN 'tickers-sub' THEN 'tickers' END AS dest,
  stream_key, event_ts, received_ts AS ingest_ts, data AS payload, l.snapshot_id
FROM {{decoded_messages}} m
JOIN lists l ON m.received_ts >= l.taken_ts AND (l.next_ts IS NULL OR m.received_ts < l.next_ts)
JOIN trading t ON t.snapshot_id = l.snapshot_id AND t.symbol = lower(json_extract_string(CASE WHEN is_object THEN data END, '$.data.s'))
WHERE reason IS NULL AND symbol_kind = 'string'
