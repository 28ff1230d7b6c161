WITH rows_per AS (
    SELECT endpoint, date_trunc('hour', timezone('UTC', event_ts)) AS w, count(*) AS n_rows
    FROM invocations GROUP BY ALL
),
ev AS (SELECT DISTINCT event_id, endpoint, event_ts, arrival_ts, status_code, latency_ms FROM invocations),
ev_per AS (
    SELECT endpoint, date_trunc('hour', timezone('UTC', event_ts)) AS w, count(*) AS n_events,
           count(CASE WHEN status_code <> 200 THEN 1 END) AS n_errors,
           count(CASE WHEN arrival_ts > event_ts + INTERVAL 1 HOUR THEN 1 END) AS n_late,
           avg(latency_ms) AS mean_latency_ms
    FROM ev GROUP BY ALL
)
SELECT r.endpoint, r.w AS window_start, CAST(r.n_rows AS BIGINT) AS n_rows, CAST(e.n_events AS BIGINT) AS n_events,
       CAST(e.n_errors AS BIGINT) AS n_errors, CAST(e.n_late AS BIGINT) AS n_late, e.mean_latency_ms
FROM rows_per r JOIN ev_per e USING (endpoint, w)
