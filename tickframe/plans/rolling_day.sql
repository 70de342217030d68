-- Figures of the last 24 hours at each minute candle; the window is open at its far end.
WITH c AS (SELECT * FROM {{candles_1m}} WHERE bucket_ts IS NOT NULL)
SELECT symbol, bucket_ts, first(open) OVER w AS open, max(high) OVER w AS high, min(low) OVER w AS low, close,
  CAST(sum(volume) OVER w AS DECIMAL(38, 9)) AS volume, CAST(sum(n_trades) OVER w AS BIGINT) AS n_trades,
  close - first(open) OVER w AS price_change,
  100.0::DOUBLE * CAST(close - first(open) OVER w AS DOUBLE) / CAST(first(open) OVER w AS DOUBLE) AS price_change_pct
FROM c
WINDOW w AS (PARTITION BY symbol ORDER BY bucket_ts RANGE BETWEEN INTERVAL 1439 MINUTE PRECEDING AND CURRENT ROW)
