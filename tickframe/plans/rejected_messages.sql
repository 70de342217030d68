SELECT message_id, attempt, subscription, received_ts, data, reason
FROM {{decoded_messages}} WHERE reason IS NOT NULL
