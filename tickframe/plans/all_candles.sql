SELECT '1m' AS width, * FROM {{candles_1m}}
UNION ALL SELECT '5m', * FROM {{candles_5m}}
UNION ALL SELECT '15m', * FROM {{candles_15m}}
UNION ALL SELECT '1h', * FROM {{candles_1h}}
UNION ALL SELECT '1d', * FROM {{candles_1d}}
