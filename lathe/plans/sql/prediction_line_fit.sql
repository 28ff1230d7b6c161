WITH s AS (SELECT sepal_length AS x, 4.3 + 0.41 * petal_length AS y FROM specimens WHERE petal_length IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS n,
       CASE WHEN var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) END AS slope,
       avg(y) - coalesce(CASE WHEN var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) END, 0) * avg(x) AS intercept,
       CASE WHEN var_pop(x) > 0 THEN corr(x, y) * corr(x, y) END AS r2
FROM s
