WITH s AS (
    SELECT *, ('0x' || substr(md5('42:' || CAST(specimen_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 AS u
    FROM specimens
    WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL AND petal_length IS NOT NULL AND petal_width IS NOT NULL
),
tr AS (SELECT * FROM s WHERE u < 0.7),
q AS (SELECT * FROM s WHERE u >= 0.7),
d AS (
    SELECT q.specimen_id AS qid, q.species AS qs, t.specimen_id AS tid, t.species AS ts,
           sqrt(0.0 + (q.sepal_length - t.sepal_length) * (q.sepal_length - t.sepal_length)
                    + (q.sepal_width - t.sepal_width) * (q.sepal_width - t.sepal_width)
                    + (q.petal_length - t.petal_length) * (q.petal_length - t.petal_length)
                    + (q.petal_width - t.petal_width) * (q.petal_width - t.petal_width)) AS dist
    FROM q CROSS JOIN tr AS t
),
nn AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY dist, tid) AS rn FROM d) WHERE rn <= 5),
v AS (SELECT qid, qs, ts, count(*) AS votes, sum(dist) AS sd FROM nn GROUP BY qid, qs, ts),
b AS (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY votes DESC, sd, ts) AS rk FROM v)
SELECT qid AS specimen_id, qs AS species, ts AS predicted, CAST(votes AS INTEGER) AS votes FROM b WHERE rk = 1
