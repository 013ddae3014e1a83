WITH cut AS (
    SELECT seq, reason, regexp_extract_all(line, '[^ \t]+') AS tokens,
           regexp_extract(
               tokens[2],
               '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d)(?::([0-5]\d)(?:\.(\d{1,9}))?)?'
                   || '(Z|[+-](?:0\d|1[0-4]):[0-5]\d)$',
               ['to_minute', 'seconds', 'fraction', 'zone']) AS parts
    FROM $quarantine_lines
)
SELECT seq, reason AS fault, tokens[1] AS ip_addr,
       epoch_ms(try_cast(parts.to_minute || ':' || lpad(parts.seconds, 2, '0') || parts.zone
                         AS TIMESTAMPTZ)) + rpad(parts.fraction, 3, '0')::INTEGER AS ts_ms,
       tokens[3] AS method, tokens[4] AS url, tokens[5] AS response_code,
       tokens[6] AS response_time, tokens[7] AS session_id
FROM cut
WHERE len(tokens) >= 7 AND ts_ms IS NOT NULL
