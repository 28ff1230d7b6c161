-- Shared prefix: every metric match in every distinct log line, with its position among the metric's matches.
WITH logs AS (SELECT DISTINCT * FROM job_logs),
found AS (
    SELECT job_name, ts, 'train-auc' AS metric, regexp_extract_all(message, 'train-auc:([-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)', 1) AS vals FROM logs
    UNION ALL SELECT job_name, ts, 'validation-auc', regexp_extract_all(message, 'validation-auc:([-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)', 1) FROM logs
    UNION ALL SELECT job_name, ts, 'gcv', regexp_extract_all(message, 'gcv: ([-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)', 1) FROM logs
    UNION ALL SELECT job_name, ts, 'mse', regexp_extract_all(message, 'mse: ([-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)', 1) FROM logs
),
metrics AS (
    SELECT job_name, ts, metric, value, pos FROM (
        SELECT job_name, ts, metric, TRY_CAST(unnest(vals) AS DOUBLE) AS value, generate_subscripts(vals, 1) AS pos
        FROM found
    ) WHERE value IS NOT NULL
)
