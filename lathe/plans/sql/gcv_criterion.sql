WITH s AS (SELECT sepal_length - (4.3 + 0.41 * petal_length) AS r FROM specimens WHERE petal_length IS NOT NULL),
m AS (SELECT count(*) AS n, avg(r * r) AS mse FROM s)
SELECT CAST(n AS BIGINT) AS n, mse,
       CASE WHEN n > 3.5 THEN mse / pow(1 - 3.5 / n, 2) END AS gcv
FROM m
