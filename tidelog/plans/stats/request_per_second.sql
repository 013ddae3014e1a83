SELECT ts_ms, request_per_second FROM $stats
