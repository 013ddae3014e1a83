WITH pairs AS (
    SELECT section_name, unnest(string_split(regexp_extract(url, '(?s)\?(.*)', 1), '&')) AS pair
    FROM (SELECT DISTINCT * FROM $sectioned_requests)
), counted AS (
    SELECT section_name, string_split(pair, '=')[1] AS parameter,
           regexp_extract(pair, '(?s)=(.*)', 1) AS content, count(*) AS n
    FROM pairs
    WHERE pair <> ''
    GROUP BY ALL
)
SELECT section_name, parameter, sum(n)::BIGINT AS uses, count(*) AS distinct_values,
       first(content ORDER BY n DESC, content) AS commonest_value
FROM counted
GROUP BY section_name, parameter
