SELECT session_id, last_seen_ms, last_error_ms
FROM $session_state_merge
WHERE greatest(last_seen_ms, last_error_ms) + 30000
      >= coalesce((SELECT max(tick) FROM $session_requests), last_seen_ms)
