-- with: _scored_traffic
, c AS (
    SELECT endpoint,
           sum(CASE WHEN label = 1 AND pred = 1 THEN 1 ELSE 0 END) AS tp,
           sum(CASE WHEN label = 0 AND pred = 1 THEN 1 ELSE 0 END) AS fp,
           sum(CASE WHEN label = 0 AND pred = 0 THEN 1 ELSE 0 END) AS tn,
           sum(CASE WHEN label = 1 AND pred = 0 THEN 1 ELSE 0 END) AS fn,
           count(*) AS n,
           sum(-(label * ln(least(greatest(score, 1e-15), 1 - 1e-15))
                 + (1 - label) * ln(1 - least(greatest(score, 1e-15), 1 - 1e-15)))) AS ll
    FROM scored GROUP BY endpoint
),
r AS (
    SELECT *, tn + fp AS s0, tp + fn AS s1,
           CAST(tn AS DOUBLE) / nullif(tn + fn, 0) AS p0, CAST(tn AS DOUBLE) / nullif(tn + fp, 0) AS r0,
           CAST(tp AS DOUBLE) / nullif(tp + fp, 0) AS p1, CAST(tp AS DOUBLE) / nullif(tp + fn, 0) AS r1
    FROM c
),
f AS (SELECT *, 2 * p0 * r0 / nullif(p0 + r0, 0) AS f0, 2 * p1 * r1 / nullif(p1 + r1, 0) AS f1_ FROM r)
SELECT endpoint, CAST(0 AS INTEGER) AS class, CAST(s0 AS BIGINT) AS support, p0 AS precision, r0 AS recall, f0 AS f1,
       CAST(tp + tn AS DOUBLE) / n AS accuracy, ll / n AS log_loss FROM f
UNION ALL
SELECT endpoint, 1, CAST(s1 AS BIGINT), p1, r1, f1_, CAST(tp + tn AS DOUBLE) / n, ll / n FROM f
UNION ALL
SELECT endpoint, NULL, CAST(n AS BIGINT), (s0 * p0 + s1 * p1) / n, (s0 * r0 + s1 * r1) / n, (s0 * f0 + s1 * f1_) / n,
       CAST(tp + tn AS DOUBLE) / n, ll / n FROM f
