-- The sessions whose first three requests avoid /sub, and whether a later one goes there.
SELECT session_id, bool_or(starts_with(url, '/sub')) AS converted
FROM $page_views
GROUP BY session_id
HAVING count(*) FILTER (nth <= 3 AND NOT starts_with(url, '/sub')) = 3
