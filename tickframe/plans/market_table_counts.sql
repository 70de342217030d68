SELECT 'trades' AS name, count(*) AS n_rows FROM {{clean_trades}}
UNION ALL SELECT 'ohlcv_1m', count(*) FROM {{candles_1m}}
UNION ALL SELECT 'ohlcv_5m', count(*) FROM {{candles_5m}}
UNION ALL SELECT 'ohlcv_15m', count(*) FROM {{candles_15m}}
UNION ALL SELECT 'ohlcv_1h', count(*) FROM {{candles_1h}}
UNION ALL SELECT 'ohlcv_1d', count(*) FROM {{candles_1d}}
