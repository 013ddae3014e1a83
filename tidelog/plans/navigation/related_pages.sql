WITH seen AS (
    SELECT *, count(*) OVER (PARTITION BY page) AS audience
    FROM (SELECT DISTINCT page, session_id FROM $record_requests
          WHERE url IS NOT NULL AND session_id NOT IN ('', '-'))
), pairs AS (
    SELECT a.page, b.page AS related_page, count(*) AS shared_sessions,
           count(*) / (a.audience + b.audience - count(*)) AS similarity
    FROM seen AS a JOIN seen AS b ON a.session_id = b.session_id AND a.page <> b.page
    GROUP BY a.page, b.page, a.audience, b.audience
    HAVING count(*) >= 2
)
SELECT page,
       (row_number() OVER (PARTITION BY page ORDER BY similarity DESC, related_page))::INTEGER AS place,
       related_page, shared_sessions, similarity
FROM pairs
QUALIFY place <= 10
