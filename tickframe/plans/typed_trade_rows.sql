-- Every raw trade row typed from its trade object (the payload's data member
-- when that is an object, else the root), with the payload kept for ties.
SELECT
  lower(stream) AS stream,
  ingest_ts,
  event_ts,
  CASE WHEN json_type(t, '$.s') = 'VARCHAR' THEN upper(json_extract_string(t, '$.s')) END AS symbol,
  TRY_CAST(json_extract_string(t, '$.t') AS BIGINT) AS trade_id,
  TRY_CAST(json_extract_string(t, '$.p') AS DECIMAL(38, 9)) AS price,
  TRY_CAST(json_extract_string(t, '$.q') AS DECIMAL(38, 9)) AS qty,
  TRY_CAST(json_extract_string(t, '$.m') AS BOOLEAN) AS is_buyer_maker,
  CASE WHEN abs(TRY_CAST(json_extract_string(t, '$.T') AS BIGINT)) <= 9223372036854775
       THEN to_timestamp(0) + to_microseconds(TRY_CAST(json_extract_string(t, '$.T') AS BIGINT) * 1000) END AS trade_ts,
  CASE WHEN abs(TRY_CAST(json_extract_string(t, '$.E') AS BIGINT)) <= 9223372036854775
       THEN to_timestamp(0) + to_microseconds(TRY_CAST(json_extract_string(t, '$.E') AS BIGINT) * 1000) END AS event_time_ws,
  payload
FROM (
  SELECT *, CASE WHEN json_type(j, '$.data') = 'OBJECT' THEN json_extract(j, '$.data') ELSE j END AS t
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM raw_trades)
)
