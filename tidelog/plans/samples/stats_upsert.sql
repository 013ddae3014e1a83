SELECT * FROM $stats_wide
UNION ALL
SELECT * FROM $stored_stats ANTI JOIN $stats_wide USING (ts_ms)
