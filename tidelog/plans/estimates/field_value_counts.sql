-- The true number of rows of each address, session and url.
SELECT field, item, count(*) AS requests
FROM (UNPIVOT weblog_records ON ip_addr, session_id, url INTO NAME field VALUE item)
GROUP BY field, item
