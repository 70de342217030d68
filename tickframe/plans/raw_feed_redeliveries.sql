SELECT feed, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_payloads, count_if(n > 1) AS n_repeated_payloads,
  CAST(sum(n) AS BIGINT) - count(*) AS n_extra_rows
FROM (SELECT feed, payload, count(*) AS n FROM {{raw_feed_rows}} GROUP BY feed, payload)
GROUP BY feed
