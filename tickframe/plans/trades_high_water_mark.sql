SELECT max(event_ts) AS max_event_ts, count(*) AS n_trades FROM {{clean_trades}}
