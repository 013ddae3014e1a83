SELECT lifetime_ms, section_name, count(*) AS requests,
       requests - count(DISTINCT (url, floor(ts_ms / lifetime_ms))) AS hits,
       hits / requests AS hit_share
FROM (SELECT DISTINCT *, unnest([10000, 60000, 600000])::BIGINT AS lifetime_ms
      FROM $sectioned_requests
      WHERE ts IS NOT NULL AND url IS NOT NULL AND method = 'GET' AND status = 200)
GROUP BY lifetime_ms, section_name
