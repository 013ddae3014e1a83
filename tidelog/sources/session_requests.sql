-- The request records that have a time and a session.
SELECT * FROM $record_requests WHERE ts IS NOT NULL AND session_id IS NOT NULL
