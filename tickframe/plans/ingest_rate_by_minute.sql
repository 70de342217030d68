SELECT feed,
  to_timestamp(0) + to_microseconds(CAST(floor(epoch_us(ingest_ts) / 60000000.0) AS BIGINT) * 60000000) AS minute,
  count(*) AS n_rows,
  count_if(coalesce(epoch_us(ingest_ts) - epoch_us(event_ts) > 600000000, false)) AS n_late
FROM {{raw_feed_rows}}
GROUP BY ALL
