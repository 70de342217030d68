SELECT message_id, attempt, is_object, data_kind, symbol_kind FROM {{decoded_messages}}
