SELECT message_id, attempt, stream_key FROM {{decoded_messages}} WHERE reason IS NULL
