SELECT symbol, trade_id, event_ts, event_date, minute_bucket, hour_bucket FROM {{clean_trades}}
