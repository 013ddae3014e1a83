-- The stored stats table, keyed by milliseconds.
SELECT epoch_ms(date_trunc('millisecond', ts)) AS ts_ms, * EXCLUDE (ts) FROM stats_store
