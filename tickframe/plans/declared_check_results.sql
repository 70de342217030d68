-- Results of the 69 declared checks over raw, staged, clean trade and candle layers.
WITH raw AS (SELECT * FROM raw_trades),
staging AS ({{staged_trades}}),
trades AS ({{clean_trades}}),
c1m AS ({{candles_1m}}),
c5m AS ({{candles_5m}}),
c15m AS ({{candles_15m}}),
c1h AS ({{candles_1h}}),
c1d AS ({{candles_1d}})
SELECT model, kind AS "check", columns, failures, failures = 0 AS passed FROM (
  SELECT 'raw' AS model, 'not_null' AS kind, 'stream' AS columns, count_if(stream IS NULL) AS failures FROM raw
  UNION ALL
  SELECT 'raw' AS model, 'not_null' AS kind, 'ingest_ts' AS columns, count_if(ingest_ts IS NULL) AS failures FROM raw
  UNION ALL
  SELECT 'staging' AS model, 'not_null' AS kind, 'stream' AS columns, count_if(stream IS NULL) AS failures FROM staging
  UNION ALL
  SELECT 'staging' AS model, 'not_null' AS kind, 'ingest_ts' AS columns, count_if(ingest_ts IS NULL) AS failures FROM staging
  UNION ALL
  SELECT 'staging' AS model, 'not_null' AS kind, 'event_ts' AS columns, count_if(event_ts IS NULL) AS failures FROM staging
  UNION ALL
  SELECT 'staging' AS model, 'not_null' AS kind, 'symbol' AS columns, count_if(symbol IS NULL) AS failures FROM staging
  UNION ALL
  SELECT 'staging' AS model, 'not_null' AS kind, 'trade_id' AS columns, count_if(trade_id IS NULL) AS failures FROM staging
  UNION ALL
  SELECT 'staging' AS model, 'not_null' AS kind, 'price' AS columns, count_if(price IS NULL) AS failures FROM staging
  UNION ALL
  SELECT 'staging' AS model, 'not_null' AS kind, 'qty' AS columns, count_if(qty IS NULL) AS failures FROM staging
  UNION ALL
  SELECT 'staging' AS model, 'not_null' AS kind, 'trade_ts' AS columns, count_if(trade_ts IS NULL) AS failures FROM staging
  UNION ALL
  SELECT 'trades' AS model, 'not_null' AS kind, 'stream' AS columns, count_if(stream IS NULL) AS failures FROM trades
  UNION ALL
  SELECT 'trades' AS model, 'not_null' AS kind, 'ingest_ts' AS columns, count_if(ingest_ts IS NULL) AS failures FROM trades
  UNION ALL
  SELECT 'trades' AS model, 'not_null' AS kind, 'event_ts' AS columns, count_if(event_ts IS NULL) AS failures FROM trades
  UNION ALL
  SELECT 'trades' AS model, 'not_null' AS kind, 'trade_ts' AS columns, count_if(trade_ts IS NULL) AS failures FROM trades
  UNION ALL
  SELECT 'trades' AS model, 'not_null' AS kind, 'event_time_ws' AS columns, count_if(event_time_ws IS NULL) AS failures FROM trades
  UNION ALL
  SELECT 'trades' AS model, 'not_null' AS kind, 'symbol' AS columns, count_if(symbol IS NULL) AS failures FROM trades
  UNION ALL
  SELECT 'trades' AS model, 'not_null' AS kind, 'trade_id' AS columns, count_if(trade_id IS NULL) AS failures FROM trades
  UNION ALL
  SELECT 'trades' AS model, 'not_null' AS kind, 'price' AS columns, count_if(price IS NULL) AS failures FROM trades
  UNION ALL
  SELECT 'trades' AS model, 'not_null' AS kind, 'qty' AS columns, count_if(qty IS NULL) AS failures FROM trades
  UNION ALL
  SELECT 'trades' AS model, 'not_null' AS kind, 'is_buyer_maker' AS columns, count_if(is_buyer_maker IS NULL) AS failures FROM trades
  UNION ALL
  SELECT 'trades' AS model, 'not_null' AS kind, 'event_date' AS columns, count_if(event_date IS NULL) AS failures FROM trades
  UNION ALL
  SELECT 'trades' AS model, 'not_null' AS kind, 'minute_bucket' AS columns, count_if(minute_bucket IS NULL) AS failures FROM trades
  UNION ALL
  SELECT 'trades' AS model, 'not_null' AS kind, 'hour_bucket' AS columns, count_if(hour_bucket IS NULL) AS failures FROM trades
  UNION ALL
  SELECT 'trades', 'unique', 'symbol,trade_id', (SELECT count(*) FROM (SELECT symbol, trade_id FROM trades GROUP BY symbol, trade_id HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'ohlcv_1m' AS model, 'not_null' AS kind, 'symbol' AS columns, count_if(symbol IS NULL) AS failures FROM c1m
  UNION ALL
  SELECT 'ohlcv_1m' AS model, 'not_null' AS kind, 'bucket_ts' AS columns, count_if(bucket_ts IS NULL) AS failures FROM c1m
  UNION ALL
  SELECT 'ohlcv_1m' AS model, 'not_null' AS kind, 'open' AS columns, count_if(open IS NULL) AS failures FROM c1m
  UNION ALL
  SELECT 'ohlcv_1m' AS model, 'not_null' AS kind, 'high' AS columns, count_if(high IS NULL) AS failures FROM c1m
  UNION ALL
  SELECT 'ohlcv_1m' AS model, 'not_null' AS kind, 'low' AS columns, count_if(low IS NULL) AS failures FROM c1m
  UNION ALL
  SELECT 'ohlcv_1m' AS model, 'not_null' AS kind, 'close' AS columns, count_if(close IS NULL) AS failures FROM c1m
  UNION ALL
  SELECT 'ohlcv_1m' AS model, 'not_null' AS kind, 'volume' AS columns, count_if(volume IS NULL) AS failures FROM c1m
  UNION ALL
  SELECT 'ohlcv_1m' AS model, 'not_null' AS kind, 'n_trades' AS columns, count_if(n_trades IS NULL) AS failures FROM c1m
  UNION ALL
  SELECT 'ohlcv_1m', 'unique', 'symbol,bucket_ts', (SELECT count(*) FROM (SELECT symbol, bucket_ts FROM c1m GROUP BY symbol, bucket_ts HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'ohlcv_5m' AS model, 'not_null' AS kind, 'symbol' AS columns, count_if(symbol IS NULL) AS failures FROM c5m
  UNION ALL
  SELECT 'ohlcv_5m' AS model, 'not_null' AS kind, 'bucket_ts' AS columns, count_if(bucket_ts IS NULL) AS failures FROM c5m
  UNION ALL
  SELECT 'ohlcv_5m' AS model, 'not_null' AS kind, 'open' AS columns, count_if(open IS NULL) AS failures FROM c5m
  UNION ALL
  SELECT 'ohlcv_5m' AS model, 'not_null' AS kind, 'high' AS columns, count_if(high IS NULL) AS failures FROM c5m
  UNION ALL
  SELECT 'ohlcv_5m' AS model, 'not_null' AS kind, 'low' AS columns, count_if(low IS NULL) AS failures FROM c5m
  UNION ALL
  SELECT 'ohlcv_5m' AS model, 'not_null' AS kind, 'close' AS columns, count_if(close IS NULL) AS failures FROM c5m
  UNION ALL
  SELECT 'ohlcv_5m' AS model, 'not_null' AS kind, 'volume' AS columns, count_if(volume IS NULL) AS failures FROM c5m
  UNION ALL
  SELECT 'ohlcv_5m' AS model, 'not_null' AS kind, 'n_trades' AS columns, count_if(n_trades IS NULL) AS failures FROM c5m
  UNION ALL
  SELECT 'ohlcv_5m', 'unique', 'symbol,bucket_ts', (SELECT count(*) FROM (SELECT symbol, bucket_ts FROM c5m GROUP BY symbol, bucket_ts HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'ohlcv_15m' AS model, 'not_null' AS kind, 'symbol' AS columns, count_if(symbol IS NULL) AS failures FROM c15m
  UNION ALL
  SELECT 'ohlcv_15m' AS model, 'not_null' AS kind, 'bucket_ts' AS columns, count_if(bucket_ts IS NULL) AS failures FROM c15m
  UNION ALL
  SELECT 'ohlcv_15m' AS model, 'not_null' AS kind, 'open' AS columns, count_if(open IS NULL) AS failures FROM c15m
  UNION ALL
  SELECT 'ohlcv_15m' AS model, 'not_null' AS kind, 'high' AS columns, count_if(high IS NULL) AS failures FROM c15m
  UNION ALL
  SELECT 'ohlcv_15m' AS model, 'not_null' AS kind, 'low' AS columns, count_if(low IS NULL) AS failures FROM c15m
  UNION ALL
  SELECT 'ohlcv_15m' AS model, 'not_null' AS kind, 'close' AS columns, count_if(close IS NULL) AS failures FROM c15m
  UNION ALL
  SELECT 'ohlcv_15m' AS model, 'not_null' AS kind, 'volume' AS columns, count_if(volume IS NULL) AS failures FROM c15m
  UNION ALL
  SELECT 'ohlcv_15m' AS model, 'not_null' AS kind, 'n_trades' AS columns, count_if(n_trades IS NULL) AS failures FROM c15m
  UNION ALL
  SELECT 'ohlcv_15m', 'unique', 'symbol,bucket_ts', (SELECT count(*) FROM (SELECT symbol, bucket_ts FROM c15m GROUP BY symbol, bucket_ts HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'ohlcv_1h' AS model, 'not_null' AS kind, 'symbol' AS columns, count_if(symbol IS NULL) AS failures FROM c1h
  UNION ALL
  SELECT 'ohlcv_1h' AS model, 'not_null' AS kind, 'bucket_ts' AS columns, count_if(bucket_ts IS NULL) AS failures FROM c1h
  UNION ALL
  SELECT 'ohlcv_1h' AS model, 'not_null' AS kind, 'open' AS columns, count_if(open IS NULL) AS failures FROM c1h
  UNION ALL
  SELECT 'ohlcv_1h' AS model, 'not_null' AS kind, 'high' AS columns, count_if(high IS NULL) AS failures FROM c1h
  UNION ALL
  SELECT 'ohlcv_1h' AS model, 'not_null' AS kind, 'low' AS columns, count_if(low IS NULL) AS failures FROM c1h
  UNION ALL
  SELECT 'ohlcv_1h' AS model, 'not_null' AS kind, 'close' AS columns, count_if(close IS NULL) AS failures FROM c1h
  UNION ALL
  SELECT 'ohlcv_1h' AS model, 'not_null' AS kind, 'volume' AS columns, count_if(volume IS NULL) AS failures FROM c1h
  UNION ALL
  SELECT 'ohlcv_1h' AS model, 'not_null' AS kind, 'n_trades' AS columns, count_if(n_trades IS NULL) AS failures FROM c1h
  UNION ALL
  SELECT 'ohlcv_1h', 'unique', 'symbol,bucket_ts', (SELECT count(*) FROM (SELECT symbol, bucket_ts FROM c1h GROUP BY symbol, bucket_ts HAVING count(*) > 1)) FROM (SELECT 1)
  UNION ALL
  SELECT 'ohlcv_1d' AS model, 'not_null' AS kind, 'symbol' AS columns, count_if(symbol IS NULL) AS failures FROM c1d
  UNION ALL
  SELECT 'ohlcv_1d' AS model, 'not_null' AS kind, 'bucket_ts' AS columns, count_if(bucket_ts IS NULL) AS failures FROM c1d
  UNION ALL
  SELECT 'ohlcv_1d' AS model, 'not_null' AS kind, 'open' AS columns, count_if(open IS NULL) AS failures FROM c1d
  UNION ALL
  SELECT 'ohlcv_1d' AS model, 'not_null' AS kind, 'high' AS columns, count_if(high IS NULL) AS failures FROM c1d
  UNION ALL
  SELECT 'ohlcv_1d' AS model, 'not_null' AS kind, 'low' AS columns, count_if(low IS NULL) AS failures FROM c1d
  UNION ALL
  SELECT 'ohlcv_1d' AS model, 'not_null' AS kind, 'close' AS columns, count_if(close IS NULL) AS failures FROM c1d
  UNION ALL
  SELECT 'ohlcv_1d' AS model, 'not_null' AS kind, 'volume' AS columns, count_if(volume IS NULL) AS failures FROM c1d
  UNION ALL
  SELECT 'ohlcv_1d' AS model, 'not_null' AS kind, 'n_trades' AS columns, count_if(n_trades IS NULL) AS failures FROM c1d
  UNION ALL
  SELECT 'ohlcv_1d', 'unique', 'symbol,bucket_ts', (SELECT count(*) FROM (SELECT symbol, bucket_ts FROM c1d GROUP BY symbol, bucket_ts HAVING count(*) > 1)) FROM (SELECT 1)
)
