-- The request records, with their times in milliseconds, tick, page and numeric fields.
SELECT *,
       epoch_ms(date_trunc('millisecond', ts)) AS ts_ms,
       epoch_ms(date_trunc('millisecond', arrived_at)) AS arrived_ms,
       (floor(arrived_ms / 1000)::BIGINT + 1) * 1000 AS tick,
       string_split(url, '?')[1] AS page,
       CASE WHEN regexp_full_match(response_code, '[+-]?[0-9]+')
            THEN try_cast(response_code AS INTEGER) END AS status,
       CASE WHEN regexp_full_match(response_time, '[0-9]{1,6}')
            THEN try_cast(response_time AS INTEGER) END AS duration
FROM weblog_records
