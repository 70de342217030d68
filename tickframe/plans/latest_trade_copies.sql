SELECT stream, ingest_ts, event_ts, symbol, trade_id, price, qty, is_buyer_maker, trade_ts, event_time_ws
FROM {{latest_typed_trade_rows}}
