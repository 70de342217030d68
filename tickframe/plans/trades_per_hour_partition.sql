SELECT hour_bucket, count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols FROM {{clean_trades}} GROUP BY hour_bucket
