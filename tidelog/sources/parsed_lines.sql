-- Every message with its tokens. ts_ms is null for a malformed line.
SELECT seq, shard, line,
       epoch_ms(date_trunc('millisecond', arrived_at)) AS arrived_ms,
       coalesce(len(tokens), 0) >= 7 AS is_complete,
       CASE WHEN len(tokens) >= 7 AND regexp_full_match(
                tokens[2], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?Z')
            THEN epoch_ms(try_cast(tokens[2][:19] AS TIMESTAMP))
                 + try_cast(rpad(rtrim(tokens[2][21:], 'Z'), 3, '0') AS INTEGER)
       END AS ts_ms,
       tokens[1] AS ip_addr, tokens[3] AS method, tokens[4] AS url, tokens[5] AS response_code,
       tokens[6] AS response_time, tokens[7] AS session_id
FROM (SELECT *, string_split(rtrim(line, ' '), ' ') AS tokens FROM weblog_lines)
