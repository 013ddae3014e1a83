SELECT page, count(*) FILTER (nth = 1) AS first_touch,
       count(*) FILTER (nth = touches) AS last_touch, sum(1 / touches) AS linear_credit
FROM (SELECT *, min(nth) FILTER (starts_with(url, '/sub')) OVER (PARTITION BY session_id) - 1
                    AS touches
      FROM $page_views)
WHERE nth <= touches
GROUP BY page
