SELECT seq, arrived_ms, line
FROM $parsed_lines
WHERE line IS NOT NULL
QUALIFY (arrived_ms - lag(arrived_ms) OVER (PARTITION BY line ORDER BY arrived_ms, seq) <= 60000)
        IS NOT TRUE
