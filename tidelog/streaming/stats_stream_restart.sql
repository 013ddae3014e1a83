SELECT * FROM $record_stats
UNION ALL
SELECT * FROM $stored_stats ANTI JOIN $record_stats USING (ts_ms)
