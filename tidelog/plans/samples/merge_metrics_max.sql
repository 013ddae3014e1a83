SELECT ts_ms, metric, max(metric_value) AS metric_value FROM $usable_samples GROUP BY ALL
