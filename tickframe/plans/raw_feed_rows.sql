SELECT 'trade' AS feed, stream, event_ts, ingest_ts, payload FROM raw_trades
UNION ALL SELECT 'orderbook', stream, event_ts, ingest_ts, payload FROM raw_orderbook
UNION ALL SELECT 'candles', s, event_ts, ingest_ts, payload FROM raw_candles
UNION ALL SELECT 'tickers', s, event_ts, ingest_ts, payload FROM raw_tickers
