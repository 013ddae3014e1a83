-- The well-formed lines, with their tick and their numeric fields.
SELECT *,
       (floor(arrived_ms / 1000)::BIGINT + 1) * 1000 AS tick,
       CASE WHEN regexp_full_match(response_code, '[+-]?[0-9]+')
            THEN try_cast(response_code AS INTEGER) END AS status,
       CASE WHEN regexp_full_match(response_time, '[0-9]{1,6}')
            THEN try_cast(response_time AS INTEGER) END AS duration
FROM $parsed_lines
WHERE ts_ms IS NOT NULL
