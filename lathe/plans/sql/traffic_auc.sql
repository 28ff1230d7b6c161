-- with: _scored_traffic
, per AS (
    SELECT endpoint, model_version, score,
           sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS neg
    FROM scored GROUP BY endpoint, model_version, score
),
run AS (
    SELECT *, coalesce(sum(pos) OVER (PARTITION BY endpoint, model_version ORDER BY score DESC
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above
    FROM per
)
SELECT endpoint, model_version, CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(neg * (above + pos / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
FROM run GROUP BY endpoint, model_version
