SELECT snapshot_id, taken_ts, u.s.symbol AS symbol, u.s.status AS status
FROM (SELECT snapshot_id, taken_ts, unnest(symbols) AS s FROM symbol_snapshots) u
