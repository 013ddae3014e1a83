SELECT *, false AS backfilled FROM $stored_stats
UNION ALL
SELECT *, true FROM $record_stats ANTI JOIN $stored_stats USING (ts_ms)
