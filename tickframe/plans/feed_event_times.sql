SELECT message_id, attempt, event_ts, used_fallback FROM {{decoded_messages}} WHERE reason IS NULL
