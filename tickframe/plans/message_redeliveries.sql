SELECT message_id, count(*) AS n_deliveries, max(attempt) AS max_attempt,
  min(received_ts) AS first_received, max(received_ts) AS last_received, min(data) = max(data) AS same_text
FROM feed_messages GROUP BY message_id HAVING count(*) > 1
