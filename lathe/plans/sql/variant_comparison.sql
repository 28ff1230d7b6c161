-- with: _scored_traffic
, events AS (
    SELECT DISTINCT event_id, endpoint, variant, caller_id, status_code, latency_ms FROM invocations
),
vals AS (
    SELECT endpoint, variant, caller_id, 'error' AS metric, CAST(status_code <> 200 AS DOUBLE) AS x FROM events
    UNION ALL
    SELECT endpoint, variant, caller_id, 'latency_ms', latency_ms FROM events
    UNION ALL
    SELECT e.endpoint, e.variant, e.caller_id, 'correct', CAST(s.pred = s.label AS DOUBLE) FROM scored s JOIN events e USING (event_id)
),
mains AS (
    SELECT endpoint, variant AS main FROM (
        SELECT endpoint, variant, row_number() OVER (PARTITION BY endpoint ORDER BY count(*) DESC, variant) AS rn
        FROM events GROUP BY endpoint, variant
    ) WHERE rn = 1
),
means AS (
    SELECT endpoint, variant, metric, count(x) AS n, avg(x) AS value FROM vals GROUP BY ALL
),
sides AS (
    SELECT c.endpoint, c.variant, c.metric, c.n, c.value, m.n AS main_n, m.value AS main_value, mains.main
    FROM means c JOIN mains USING (endpoint)
    JOIN means m ON m.endpoint = c.endpoint AND m.variant = mains.main AND m.metric = c.metric
    WHERE c.variant <> mains.main
),
influence AS (
    SELECT s.endpoint, s.variant, s.metric, v.caller_id,
           sum(CASE WHEN v.variant = s.variant THEN (v.x - s.value) / s.n ELSE (s.main_value - v.x) / s.main_n END) AS e
    FROM sides s JOIN vals v ON v.endpoint = s.endpoint AND v.metric = s.metric AND v.variant IN (s.variant, s.main)
    GROUP BY ALL
),
errors AS (
    SELECT endpoint, variant, metric, CASE WHEN count(*) > 1 THEN round(sqrt(sum(e * e)), 9) END AS std_error
    FROM influence GROUP BY ALL
)
SELECT endpoint, variant, metric, n, value, main_n, main_value, round(value - main_value, 9) AS difference, std_error,
       abs(round(value - main_value, 9)) > 1.96 * std_error AS differs
FROM sides JOIN errors USING (endpoint, variant, metric)
