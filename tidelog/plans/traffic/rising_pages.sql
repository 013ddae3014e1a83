WITH hours AS $page_traffic_incremental
SELECT hour_ms,
       (row_number() OVER (PARTITION BY hour_ms ORDER BY gain DESC, page))::INTEGER AS place,
       page, requests, gain
FROM (SELECT this.*, this.requests - coalesce(earlier.requests, 0) AS gain
      FROM hours AS this
      LEFT JOIN hours AS earlier
          ON earlier.page = this.page AND earlier.hour_ms = this.hour_ms - 3600000)
WHERE gain > 0 AND hour_ms > (SELECT min(arrived_ms) FROM $record_requests)
QUALIFY place <= 10
