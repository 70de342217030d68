WITH s AS ({{staged_trades}})
SELECT 'raw' AS layer, 'stream' AS column_name, count_if(stream IS NULL) AS null_count FROM raw_trades
UNION ALL SELECT 'raw', 'ingest_ts', count_if(ingest_ts IS NULL) FROM raw_trades
UNION ALL SELECT 'staging', 'stream', count_if(stream IS NULL) FROM s
UNION ALL SELECT 'staging', 'ingest_ts', count_if(ingest_ts IS NULL) FROM s
UNION ALL SELECT 'staging', 'event_ts', count_if(event_ts IS NULL) FROM s
UNION ALL SELECT 'staging', 'symbol', count_if(symbol IS NULL) FROM s
UNION ALL SELECT 'staging', 'trade_id', count_if(trade_id IS NULL) FROM s
UNION ALL SELECT 'staging', 'price', count_if(price IS NULL) FROM s
UNION ALL SELECT 'staging', 'qty', count_if(qty IS NULL) FROM s
UNION ALL SELECT 'staging', 'trade_ts', count_if(trade_ts IS NULL) FROM s
