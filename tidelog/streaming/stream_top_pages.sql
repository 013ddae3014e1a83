SELECT end_ms, (row_number() OVER (PARTITION BY end_ms ORDER BY count(*) DESC, page))::INTEGER
           AS place,
       page, count(*) AS requests
FROM (SELECT page, (floor(arrived_ms / 60000)::BIGINT + unnest(range(1, 6))) * 60000 AS end_ms
      FROM $record_requests WHERE url IS NOT NULL)
GROUP BY end_ms, page
QUALIFY place <= 10
