WITH RECURSIVE seen AS $page_views,
links AS (
    SELECT DISTINCT page AS source, lead(page) OVER (PARTITION BY session_id ORDER BY nth) AS target
    FROM seen
), reached(page, depth, via_page) USING KEY (page) AS (
    (SELECT page, 0, NULL::VARCHAR FROM seen WHERE nth = 1
     GROUP BY page ORDER BY count(*) DESC, page LIMIT 1)
    UNION ALL
    (SELECT target, depth + 1, min(source)
     FROM reached JOIN links ON source = page
     WHERE target NOT IN (SELECT page FROM recurring.reached)
     GROUP BY target, depth)
)
SELECT page, depth, via_page FROM (SELECT DISTINCT page FROM seen) LEFT JOIN reached USING (page)
