-- The true numbers of sessions and addresses per minute, hour and day.
SELECT grain, epoch_ms(date_trunc(grain, epoch_ms(ts_ms))) AS start_ms, count(*) AS requests,
       count(DISTINCT session_id) AS sessions, count(DISTINCT ip_addr) AS addresses
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM $record_requests)
WHERE ts IS NOT NULL
GROUP BY 1, 2
