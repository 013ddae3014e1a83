WITH requests AS MATERIALIZED (
    SELECT seq, arrived_at, arrived_ms, session_id, status, coalesce(status >= 400, false) AS failed
    FROM $line_requests JOIN weblog_lines USING (seq)
)
SELECT floor(arrived_ms / 60000)::BIGINT * 60000 AS minute_ms, count(*) AS requests,
       count(*) FILTER (failed) AS errors, count(*) FILTER (is_first) AS new_sessions,
       count(*) FILTER (is_third) AS streak_alerts, count(*) FILTER (is_unrecovered) AS unrecovered
FROM (SELECT *, row_number() OVER session = 1 AS is_first,
             failed AND lag(failed, 1) OVER session AND lag(failed, 2) OVER session
                 AND NOT lag(failed, 3, false) OVER session AS is_third,
             failed AND NOT EXISTS (
                 FROM requests AS later
                 WHERE later.session_id = this.session_id AND later.status < 400
                   AND later.arrived_ms - this.arrived_ms BETWEEN 1 AND 30000) AS is_unrecovered
      FROM requests AS this
      WINDOW session AS (PARTITION BY session_id ORDER BY arrived_at, seq))
GROUP BY ALL
