SELECT symbol, count(*) AS n_trades,
  count_if((epoch_us(ingest_ts) - epoch_us(event_ts)) // 1000 > 600000) AS n_late,
  max(CAST(floor((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1000.0) AS BIGINT)) AS max_delay_ms
FROM {{clean_trades}}
WHERE event_ts IS NOT NULL
GROUP BY symbol
