WITH steps AS (
    SELECT * FROM $page_views
    QUALIFY page IS DISTINCT FROM lag(page) OVER (PARTITION BY session_id ORDER BY nth)
), paths AS (
    SELECT session_id, page AS page_1, lead(page) OVER in_order AS page_2,
           lead(page, 2) OVER in_order AS page_3
    FROM steps
    WINDOW in_order AS (PARTITION BY session_id ORDER BY nth)
)
SELECT (row_number() OVER (ORDER BY count(DISTINCT session_id) DESC, page_1, page_2, page_3))
           ::INTEGER AS place,
       page_1, page_2, page_3, count(DISTINCT session_id) AS sessions, count(*) AS occurrences
FROM paths
WHERE page_3 IS NOT NULL
GROUP BY page_1, page_2, page_3
QUALIFY place <= 100
