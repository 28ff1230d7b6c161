WITH kv AS (
    SELECT training_job_name, k AS name,
           json_extract_string(hyperparameters, '$."' || k || '"') AS raw
    FROM tuning_trials, unnest(json_keys(hyperparameters)) AS t(k)
),
v AS (
    SELECT training_job_name, name,
           trim(CASE WHEN length(raw) >= 2 AND starts_with(raw, '"') AND suffix(raw, '"')
                     THEN json_extract_string(raw, '$') ELSE raw END) AS value
    FROM kv WHERE NOT starts_with(name, '_')
)
SELECT t.training_job_name,
       TRY_CAST(max(CASE WHEN name = 'eta' THEN value END) AS DOUBLE) AS eta,
       TRY_CAST(max(CASE WHEN name = 'min_child_weight' THEN value END) AS DOUBLE) AS min_child_weight,
       TRY_CAST(max(CASE WHEN name = 'alpha' THEN value END) AS DOUBLE) AS alpha,
       TRY_CAST(max(CASE WHEN name = 'thresh' THEN value END) AS DOUBLE) AS thresh,
       TRY_CAST(max(CASE WHEN name = 'max_depth' THEN value END) AS INTEGER) AS max_depth,
       TRY_CAST(max(CASE WHEN name = 'num_round' THEN value END) AS INTEGER) AS num_round,
       CASE max(CASE WHEN name = 'prune' THEN value END) WHEN 'TRUE' THEN true WHEN 'true' THEN true
            WHEN 'FALSE' THEN false WHEN 'false' THEN false END AS prune
FROM tuning_trials t LEFT JOIN v USING (training_job_name)
GROUP BY t.training_job_name
