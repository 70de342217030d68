SELECT stream_key AS stream, event_ts, ingest_ts, payload FROM {{active_feed_rows}} WHERE dest = 'raw_' || 'trades'
