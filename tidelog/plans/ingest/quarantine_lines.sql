SELECT seq, shard, line, if(is_complete, 'bad_timestamp', 'too_few_tokens') AS reason
FROM $parsed_lines
WHERE ts_ms IS NULL
