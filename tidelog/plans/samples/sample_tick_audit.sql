SELECT run_id, metric, count(*) AS samples, min(second_ms) AS first_ms, max(second_ms) AS last_ms,
       count(*) - count(DISTINCT second_ms) AS repeated,
       (last_ms - first_ms) // 1000 + 1 - count(DISTINCT second_ms) AS skipped
FROM (SELECT *, floor(ts_ms / 1000)::BIGINT * 1000 AS second_ms FROM $usable_samples)
GROUP BY run_id, metric
