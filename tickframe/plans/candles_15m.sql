-- Candles per symbol and epoch-aligned bucket of 900 seconds; open and close by (event_ts, trade_id).
SELECT
  symbol,
  to_timestamp(0) + to_microseconds(CAST(floor(epoch_us(event_ts) / 900000000.0) AS BIGINT) * 900000000) AS bucket_ts,
  first(price ORDER BY event_ts, trade_id) AS open,
  max(price) AS high,
  min(price) AS low,
  last(price ORDER BY event_ts, trade_id) AS close,
  sum(qty) AS volume,
  count(*) AS n_trades
FROM {{clean_trades}}
GROUP BY ALL
