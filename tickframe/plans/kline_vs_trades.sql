WITH k AS (
  SELECT * FROM (
    SELECT
      upper(json_extract_string(payload, '$.data.s')) AS symbol,
      to_timestamp(0) + to_microseconds(TRY_CAST(json_extract_string(payload, '$.data.k.t') AS BIGINT) * 1000) AS bucket_ts,
      TRY_CAST(json_extract_string(payload, '$.data.k.c') AS DECIMAL(38, 9)) AS close,
      TRY_CAST(json_extract_string(payload, '$.data.k.v') AS DECIMAL(38, 9)) AS volume,
      TRY_CAST(json_extract_string(payload, '$.data.k.n') AS BIGINT) AS n,
      true AS listed,
      row_number() OVER (
        PARTITION BY upper(json_extract_string(payload, '$.data.s')), TRY_CAST(json_extract_string(payload, '$.data.k.t') AS BIGINT)
        ORDER BY ingest_ts DESC, payload DESC) AS rn
    FROM raw_candles
    WHERE json_valid(payload) AND TRY_CAST(json_extract_string(payload, '$.data.k.x') AS BOOLEAN)
  ) WHERE rn = 1
), c AS (SELECT * FROM {{candles_1m}} WHERE bucket_ts IS NOT NULL)
SELECT coalesce(k.symbol, c.symbol) AS symbol, coalesce(k.bucket_ts, c.bucket_ts) AS bucket_ts,
  coalesce(k.listed, false) AS in_klines,
  c.n_trades IS NOT NULL AS in_candles,
  CAST(k.close - c.close AS DECIMAL(38, 9)) AS close_diff,
  CAST(k.volume - c.volume AS DECIMAL(38, 9)) AS volume_diff,
  k.n - c.n_trades AS trades_diff,
  coalesce(k.close = c.close AND k.volume = c.volume AND k.n = c.n_trades, false) AS matches
FROM k FULL OUTER JOIN c ON k.symbol = c.symbol AND k.bucket_ts = c.bucket_ts
