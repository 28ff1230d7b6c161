WITH s AS (
    SELECT species, sepal_length AS y, 4.3 + 0.41 * petal_length AS p FROM specimens WHERE petal_length IS NOT NULL
),
g AS (
    SELECT species, count(*) AS n, avg((y - p) * (y - p)) AS mse, avg(abs(y - p)) AS mae,
           sum((y - p) * (y - p)) AS sse, var_pop(y) * count(*) AS sst
    FROM s GROUP BY GROUPING SETS ((species), ())
)
SELECT species, CAST(n AS BIGINT) AS n, mse, sqrt(mse) AS rmse, mae,
       CASE WHEN sst > 0 THEN 1 - sse / sst END AS r2
FROM g
