-- with: _scored_traffic
, per AS (
    SELECT score, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS neg
    FROM scored GROUP BY score
),
tot AS (SELECT sum(pos) AS p, sum(neg) AS n FROM per)
SELECT CAST(score AS DOUBLE) AS threshold,
       CAST(sum(pos) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS BIGINT) AS tp,
       CAST(sum(neg) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS BIGINT) AS fp,
       CAST(sum(pos) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS DOUBLE) / nullif(tot.p, 0) AS tpr,
       CAST(sum(neg) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS DOUBLE) / nullif(tot.n, 0) AS fpr
FROM per, tot
