WITH RECURSIVE uses AS (
    SELECT DISTINCT session_id, ip_addr
    FROM weblog_records
    WHERE ip_addr IS NOT NULL AND session_id NOT IN ('', '-')
), private AS (
    SELECT * FROM uses QUALIFY count(*) OVER (PARTITION BY ip_addr) <= 20
), reach AS (
    SELECT session_id, session_id AS other FROM uses
    UNION
    SELECT reach.session_id, b.session_id
    FROM reach
    JOIN private AS a ON a.session_id = reach.other
    JOIN private AS b ON b.ip_addr = a.ip_addr
)
SELECT session_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY session_id
