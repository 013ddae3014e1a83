SELECT * FROM $stats
