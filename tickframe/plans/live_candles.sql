-- All candles of the trades that landed while their symbol was trading.
SELECT * FROM {{all_candles:raw_trades=active_feed_trades}}
