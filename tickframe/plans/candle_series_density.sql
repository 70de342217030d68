SELECT symbol, min(bucket_ts) AS first_bucket, max(bucket_ts) AS last_bucket, count(*) AS n_candles,
  CAST((epoch_us(max(bucket_ts)) - epoch_us(min(bucket_ts))) // 60000000 + 1 - count(*) AS BIGINT) AS n_empty
FROM {{candles_1m}}
WHERE bucket_ts IS NOT NULL
GROUP BY symbol
