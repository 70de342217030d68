-- The latest valid copy per (symbol, trade_id); ties: event time, payload, stream.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, trade_id
    ORDER BY ingest_ts DESC NULLS LAST, event_ts DESC NULLS LAST, payload DESC NULLS LAST, stream DESC NULLS LAST) AS rn
  FROM {{valid_typed_trade_rows}}
) WHERE rn = 1
