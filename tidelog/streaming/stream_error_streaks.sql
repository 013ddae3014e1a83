SELECT seq AS alert_seq, session_id, lag(seq, 2) OVER in_order AS first_seq, arrived_ms AS alert_ms
FROM (SELECT DISTINCT *, (status >= 400) IS TRUE AS failed
      FROM $record_requests WHERE session_id IS NOT NULL)
WINDOW in_order AS (PARTITION BY session_id ORDER BY arrived_at, seq)
QUALIFY failed AND lag(failed) OVER in_order AND lag(failed, 2) OVER in_order
        AND NOT lag(failed, 3, false) OVER in_order
