-- with: _scored_traffic
SELECT s.endpoint, CAST(c.actual AS INTEGER) AS actual, CAST(c.predicted AS INTEGER) AS predicted,
       CAST(count(t.event_id) AS BIGINT) AS n
FROM (SELECT DISTINCT endpoint FROM scored) s
CROSS JOIN (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) c(actual, predicted)
LEFT JOIN scored t ON t.endpoint = s.endpoint AND t.label = c.actual AND t.pred = c.predicted
GROUP BY s.endpoint, c.actual, c.predicted
