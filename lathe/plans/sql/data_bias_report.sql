WITH c AS (SELECT DISTINCT * FROM prospects WHERE y IS NOT NULL),
long AS (
    SELECT 'job' AS facet, job AS level, y FROM c WHERE job IS NOT NULL
    UNION ALL SELECT 'marital', marital, y FROM c WHERE marital IS NOT NULL
    UNION ALL SELECT 'education', education, y FROM c WHERE education IS NOT NULL
),
per AS (SELECT facet, level, count(*) AS n_d, sum(CASE WHEN y = 'yes' THEN 1 ELSE 0 END) AS pos_d FROM long GROUP BY facet, level),
tot AS (SELECT facet, sum(n_d) AS n, sum(pos_d) AS pos FROM per GROUP BY facet),
q AS (
    SELECT per.facet, level, n_d, tot.n - n_d AS n_a,
           CAST(pos_d AS DOUBLE) / nullif(n_d, 0) AS qd, CAST(tot.pos - pos_d AS DOUBLE) / nullif(tot.n - n_d, 0) AS qa
    FROM per JOIN tot USING (facet)
)
SELECT facet, level, CAST(n_d AS BIGINT) AS n_d, CAST(n_a AS BIGINT) AS n_a,
       CAST(n_a - n_d AS DOUBLE) / nullif(n_a + n_d, 0) AS class_imbalance,
       qa - qd AS label_difference,
       CASE WHEN qd > 0 AND qd < 1 AND qa > 0 AND qa < 1
            THEN qa * ln(qa / qd) + (1 - qa) * ln((1 - qa) / (1 - qd)) END AS kl,
       CASE WHEN qd > 0 AND qd < 1 AND qa > 0 AND qa < 1
            THEN 0.5 * (qa * ln(qa / ((qa + qd) / 2)) + (1 - qa) * ln((1 - qa) / ((2 - qa - qd) / 2)))
               + 0.5 * (qd * ln(qd / ((qa + qd) / 2)) + (1 - qd) * ln((1 - qd) / ((2 - qa - qd) / 2))) END AS js,
       sqrt(2 * (qa - qd) * (qa - qd)) AS lp,
       abs(qa - qd) AS tvd,
       abs(qa - qd) AS ks
FROM q
