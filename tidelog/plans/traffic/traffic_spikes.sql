WITH seconds AS (
    SELECT (floor(ts_ms / 1000)::BIGINT + 1) * 1000 AS second_ms, count(DISTINCT seq) AS requests
    FROM $record_requests
    WHERE ts IS NOT NULL
    GROUP BY 1
), sums AS (
    SELECT *, coalesce(sum(requests) OVER earlier, 0) AS total,
           300 * coalesce(sum(requests * requests) OVER earlier, 0) - total * total AS spread
    FROM seconds
    WINDOW earlier AS (ORDER BY second_ms RANGE BETWEEN 300000 PRECEDING AND 1000 PRECEDING)
)
SELECT second_ms AS ts_ms, requests, total / 300 AS baseline_mean, sqrt(spread) / 300 AS baseline_sd
FROM sums
WHERE requests >= 3 AND 300 * requests - total > 4 * sqrt(spread)
