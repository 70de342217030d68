SELECT message_id, subscription, received_ts, attempt, data
FROM {{decoded_messages}}
WHERE data_kind = 'object' AND symbol_kind = 'string'
  AND lower(json_extract_string(CASE WHEN data_kind = 'object' THEN data END, '$.data.s')) IN (SELECT symbol FROM {{latest_trading_symbols}})
