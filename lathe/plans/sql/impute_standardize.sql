WITH s AS (
    SELECT *, CASE WHEN ('0x' || substr(md5('42:' || CAST(specimen_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.7
                   THEN 'train' ELSE 'other' END AS split
    FROM specimens
),
med AS (
    SELECT quantile_disc(sepal_width, 0.5) AS m1, quantile_disc(petal_length, 0.5) AS m2,
           quantile_disc(petal_width, 0.5) AS m3
    FROM s WHERE split = 'train'
),
f AS (
    SELECT specimen_id, split, coalesce(sepal_width, m1) AS v1, coalesce(petal_length, m2) AS v2,
           coalesce(petal_width, m3) AS v3
    FROM s, med
),
st AS (
    SELECT avg(v1) AS a1, stddev_samp(v1) AS d1, avg(v2) AS a2, stddev_samp(v2) AS d2, avg(v3) AS a3, stddev_samp(v3) AS d3
    FROM f WHERE split = 'train'
)
SELECT specimen_id, split, (v1 - a1) / d1 AS sepal_width, (v2 - a2) / d2 AS petal_length, (v3 - a3) / d3 AS petal_width
FROM f, st
