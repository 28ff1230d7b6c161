-- with: _log_metrics
, summary AS (
    SELECT job_name AS training_job_name, metric, count(*) AS n, min(value) AS mn, max(value) AS mx, avg(value) AS mean,
           stddev_samp(value) AS sd
    FROM metrics GROUP BY job_name, metric
),
last AS (
    SELECT job_name AS training_job_name, metric, value AS last FROM (
        SELECT *, row_number() OVER (PARTITION BY job_name, metric ORDER BY ts DESC, pos DESC, value DESC) AS rn FROM metrics
    ) WHERE rn = 1
),
kv AS (
    SELECT training_job_name, tuning_job_name, k AS name, json_extract_string(hyperparameters, '$."' || k || '"') AS raw
    FROM tuning_trials, unnest(json_keys(hyperparameters)) AS t(k)
),
v AS (
    SELECT training_job_name, name,
           trim(CASE WHEN length(raw) >= 2 AND starts_with(raw, '"') AND suffix(raw, '"')
                     THEN json_extract_string(raw, '$') ELSE raw END) AS value
    FROM kv
),
params AS (
    SELECT t.training_job_name, t.tuning_job_name,
           TRY_CAST(max(CASE WHEN name = 'eta' THEN value END) AS DOUBLE) AS eta,
           TRY_CAST(max(CASE WHEN name = 'max_depth' THEN value END) AS INTEGER) AS max_depth,
           TRY_CAST(max(CASE WHEN name = 'thresh' THEN value END) AS DOUBLE) AS thresh
    FROM tuning_trials t LEFT JOIN v USING (training_job_name)
    GROUP BY t.training_job_name, t.tuning_job_name
)
SELECT s.training_job_name, p.tuning_job_name, s.metric, CAST(s.n AS BIGINT) AS n, s.mn AS min, s.mx AS max, s.mean,
       CASE WHEN s.n > 1 THEN s.sd END AS sd, l.last, p.eta, p.max_depth, p.thresh
FROM summary s JOIN last l USING (training_job_name, metric) LEFT JOIN params p USING (training_job_name)
