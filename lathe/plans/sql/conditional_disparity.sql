WITH c AS (SELECT DISTINCT * FROM prospects WHERE y IS NOT NULL AND age IS NOT NULL),
per AS (
    SELECT education AS stratum, count(*) AS n,
           sum(CASE WHEN y = 'yes' THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN y <> 'yes' THEN 1 ELSE 0 END) AS neg,
           sum(CASE WHEN y = 'yes' AND age >= 60 THEN 1 ELSE 0 END) AS pos_d,
           sum(CASE WHEN y <> 'yes' AND age >= 60 THEN 1 ELSE 0 END) AS neg_d
    FROM c GROUP BY education
),
dd AS (
    SELECT *, CASE WHEN neg > 0 AND pos > 0 THEN CAST(neg_d AS DOUBLE) / neg - CAST(pos_d AS DOUBLE) / pos END AS dd
    FROM per
)
SELECT stratum, CAST(n AS BIGINT) AS n, dd, CAST(NULL AS DOUBLE) AS cdd FROM dd
UNION ALL
SELECT NULL, CAST(sum(n) AS BIGINT),
       CASE WHEN sum(neg) > 0 AND sum(pos) > 0 THEN CAST(sum(neg_d) AS DOUBLE) / sum(neg) - CAST(sum(pos_d) AS DOUBLE) / sum(pos) END,
       sum(CASE WHEN dd IS NOT NULL THEN n * dd END) / sum(CASE WHEN dd IS NOT NULL THEN n END)
FROM dd
