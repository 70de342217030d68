SELECT feed, lower(split_part(stream, '@', 1)) AS symbol, count(*) AS n_rows,
  max(event_ts) AS last_event_ts, max(ingest_ts) AS last_ingest_ts
FROM {{raw_feed_rows}}
GROUP BY ALL
