SELECT tuning_job_name, CAST(rank AS INTEGER) AS rank, training_job_name, objective_value FROM (
    SELECT *, row_number() OVER (
        PARTITION BY tuning_job_name
        ORDER BY CASE WHEN suffix(objective_name, 'auc') THEN -objective_value ELSE objective_value END, training_job_name
    ) AS rank
    FROM tuning_trials WHERE objective_value IS NOT NULL
) WHERE rank <= 3
