SELECT stream_key AS s, event_ts, received_ts AS ingest_ts, data AS payload
FROM {{decoded_messages}}
WHERE reason IS NULL AND subscription = 'candles-sub'
