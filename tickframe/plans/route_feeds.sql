SELECT message_id, attempt, received_ts,
  CASE subscription WHEN 'trades-sub' THEN 'trade' WHEN 'candles-sub' THEN 'candles'
    WHEN 'orderbook-sub' THEN 'orderbook' WHEN 'tickers-sub' THEN 'tickers' END AS feed,
  CASE subscription WHEN 'trades-sub' THEN 'trades-topic' WHEN 'candles-sub' THEN 'candles-topic'
    WHEN 'orderbook-sub' THEN 'orderbook-topic' WHEN 'tickers-sub' THEN 'tickers-topic' END AS topic,
  CASE subscription WHEN 'trades-sub' THEN 'raw_trades' WHEN 'candles-sub' THEN 'raw_candles'
    WHEN 'orderbook-sub' THEN 'raw_orderbook' WHEN 'tickers-sub' THEN 'raw_tickers' END AS raw_table
FROM feed_messages
