SELECT CASE subscription WHEN 'trades-sub' THEN 'trades-topic' WHEN 'candles-sub' THEN 'candles-topic'
    WHEN 'orderbook-sub' THEN 'orderbook-topic' WHEN 'tickers-sub' THEN 'tickers-topic' END AS topic,
  data AS value
FROM feed_messages
