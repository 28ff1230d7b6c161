WITH kv AS (
    SELECT training_job_name, k AS name, json_extract_string(hyperparameters, '$."' || k || '"') AS raw
    FROM tuning_trials, unnest(json_keys(hyperparameters)) AS t(k)
),
v AS (
    SELECT training_job_name, name,
           trim(CASE WHEN length(raw) >= 2 AND starts_with(raw, '"') AND suffix(raw, '"')
                     THEN json_extract_string(raw, '$') ELSE raw END) AS value
    FROM kv WHERE NOT starts_with(name, '_')
),
cfg AS (
    SELECT t.training_job_name, t.tuning_job_name, t.warm_start_parent, t.status,
           coalesce(string_agg(v.name || '=' || coalesce(v.value, '<null>'), chr(31) ORDER BY v.name), '') AS config
    FROM tuning_trials t LEFT JOIN v USING (training_job_name)
    GROUP BY t.training_job_name, t.tuning_job_name, t.warm_start_parent, t.status
),
runs AS (SELECT DISTINCT tuning_job_name, warm_start_parent FROM cfg WHERE warm_start_parent IS NOT NULL)
SELECT r.tuning_job_name, p.training_job_name, 'parent' AS origin
FROM runs r JOIN cfg p ON p.tuning_job_name = r.warm_start_parent
WHERE p.status = 'Completed'
UNION ALL
SELECT c.tuning_job_name, c.training_job_name, 'new'
FROM cfg c
WHERE c.warm_start_parent IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cfg p WHERE p.tuning_job_name = c.warm_start_parent AND p.config = c.config)
