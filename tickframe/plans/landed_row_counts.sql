-- Rows landed per destination, every destination listed (zero included).
WITH landed AS (
  SELECT CASE WHEN reason IS NOT NULL THEN 'rejected' ELSE
    CASE subscription WHEN 'trades-sub' THEN 'raw_trades' WHEN 'candles-sub' THEN 'raw_candles'
      WHEN 'orderbook-sub' THEN 'raw_orderbook' WHEN 'tickers-sub' THEN 'raw_tickers' END END AS dest
  FROM {{decoded_messages}}
)
SELECT d.dest, count(landed.dest) AS n_rows
FROM (VALUES ('raw_trades'), ('raw_orderbook'), ('raw_candles'), ('raw_tickers'), ('rejected')) d(dest)
LEFT JOIN landed ON landed.dest = d.dest
GROUP BY d.dest
