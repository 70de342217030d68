-- What each layer holds, how many of its checks fail, and which layers a failed check stops.
WITH results AS ({{declared_check_results}}),
counts AS (
  SELECT 'raw' AS model, count(*) AS n_rows FROM raw_trades
  UNION ALL SELECT 'staging', count(*) FROM ({{staged_trades}})
  UNION ALL SELECT name, n_rows FROM ({{market_table_counts}})
),
layers AS (
  SELECT model, n_rows, (SELECT count(*) FROM results r WHERE r.model = c.model AND NOT r.passed) AS failed FROM counts c
),
-- Every layer with each layer that it is built from, directly or through others.
needs(model, needed) AS (
  SELECT * FROM (VALUES ('staging', 'raw'), ('trades', 'raw'), ('trades', 'staging'), ('ohlcv_1m', 'raw'), ('ohlcv_1m', 'staging'), ('ohlcv_1m', 'trades')) v(a, b)
  UNION ALL
  SELECT 'ohlcv_' || w, n FROM (VALUES ('5m'), ('15m'), ('1h'), ('1d')) x(w), (VALUES ('raw'), ('staging'), ('trades'), ('ohlcv_1m')) y(n)
),
gated AS (
  SELECT l.model, NOT EXISTS (SELECT 1 FROM needs n JOIN layers f ON f.model = n.needed WHERE n.model = l.model AND f.failed > 0) AS built, n_rows, failed
  FROM layers l
)
SELECT 'none' AS gate, model, true AS built, n_rows, failed AS failed_checks FROM layers
UNION ALL
SELECT 'all', model, built, CASE WHEN built THEN n_rows END, CASE WHEN built THEN failed END FROM gated
