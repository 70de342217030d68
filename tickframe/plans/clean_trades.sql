-- Clean trades with UTC date, minute and hour buckets of the event time.
SELECT
  stream, ingest_ts, event_ts, trade_ts, event_time_ws, symbol, trade_id, price, qty, is_buyer_maker,
  DATE '1970-01-01' + CAST(floor(epoch_us(event_ts) / 86400000000.0) AS INTEGER) AS event_date,
  to_timestamp(0) + to_microseconds(CAST(floor(epoch_us(event_ts) / 60000000.0) AS BIGINT) * 60000000) AS minute_bucket,
  to_timestamp(0) + to_microseconds(CAST(floor(epoch_us(event_ts) / 3600000000.0) AS BIGINT) * 3600000000) AS hour_bucket
FROM {{latest_typed_trade_rows}}
