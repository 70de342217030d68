"""Readers and writers: declared-schema scans, partitioned tables, upserts,
append-only raw stores, JSON Lines and per-topic fan-out."""
