SELECT symbol, feed, symbol || '@' || feed AS stream_name
FROM {{latest_trading_symbols}}, (VALUES ('trade'), ('kline_1m'), ('depth'), ('ticker')) f(feed)
