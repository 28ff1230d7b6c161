SELECT endpoint, CAST(timezone('UTC', event_ts) AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT caller_id) AS BIGINT) AS callers, CAST(count(DISTINCT source_ip) AS BIGINT) AS addresses
FROM invocations
GROUP BY endpoint, CAST(timezone('UTC', event_ts) AS DATE)
