-- Every delivery classified: JSON object or not, kind of data and data.s,
-- stream key, feed event time and reject reason.
WITH m AS (
  SELECT *,
    coalesce(json_valid(data) AND json_type(CASE WHEN json_valid(data) THEN data END) = 'OBJECT', false) AS is_object,
    CASE WHEN json_valid(data) THEN data END AS j
  FROM feed_messages
), k AS (
  SELECT *,
    CASE WHEN is_object THEN
      CASE json_type(j, '$.data') WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null'
        ELSE CASE WHEN json_type(j, '$.data') IS NULL THEN 'missing' ELSE 'other' END END
    END AS data_kind
  FROM m
), s AS (
  SELECT *,
    CASE
      WHEN data_kind = 'missing' THEN 'missing'
      WHEN data_kind = 'object' THEN
        CASE json_type(j, '$.data.s') WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null'
          ELSE CASE WHEN json_type(j, '$.data.s') IS NULL THEN 'missing' ELSE 'other' END END
    END AS symbol_kind,
    CASE subscription
      WHEN 'trades-sub' THEN '$.data.T' WHEN 'candles-sub' THEN '$.data.k.T'
      WHEN 'orderbook-sub' THEN '$.data.E' WHEN 'tickers-sub' THEN '$.data.E' END AS ts_path
  FROM k
), t AS (
  SELECT *,
    CASE WHEN is_object AND json_type(j, ts_path) IN ('BIGINT', 'UBIGINT')
          AND TRY_CAST(json_extract_string(j, ts_path) AS BIGINT) BETWEEN 0 AND 253402300799999
      THEN TRY_CAST(json_extract_string(j, ts_path) AS BIGINT) END AS ts_ms
  FROM s
)
SELECT message_id, subscription, received_ts, attempt, data, is_object, data_kind, symbol_kind,
  CASE WHEN NOT is_object THEN 'bad_json'
       WHEN data_kind IN ('null', 'other') THEN 'bad_data'
       WHEN symbol_kind IN ('null', 'other') THEN 'bad_symbol' END AS reason,
  CASE WHEN is_object THEN
    lower(coalesce(json_extract_string(j, '$.data.s'), '')) || '@' || coalesce(json_extract_string(j, '$.data.e'), '')
  END AS stream_key,
  coalesce(to_timestamp(0) + to_microseconds(ts_ms * 1000), received_ts) AS event_ts,
  ts_ms IS NULL AS used_fallback
FROM t
