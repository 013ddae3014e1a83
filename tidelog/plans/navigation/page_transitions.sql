WITH seen AS $page_views
SELECT a.page AS from_page, b.page AS to_page, count(*) AS moves,
       count(DISTINCT a.session_id) AS sessions, count(*) FILTER (b.status >= 400) AS failed,
       count(*) / sum(count(*)) OVER (PARTITION BY a.page) AS share
FROM seen AS a JOIN seen AS b ON b.session_id = a.session_id AND b.nth = a.nth + 1
GROUP BY a.page, b.page
