SELECT training_job_name, tuning_job_name, status, objective_value,
       (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS elapsed_seconds,
       CAST(CASE WHEN objective_value IS NOT NULL THEN dense_rank() OVER (
            PARTITION BY tuning_job_name
            ORDER BY CASE WHEN suffix(objective_name, 'auc') THEN -objective_value ELSE objective_value END NULLS LAST) END
            AS INTEGER) AS rank,
       CASE WHEN suffix(objective_name, 'auc')
            THEN max(objective_value) OVER (PARTITION BY tuning_job_name ORDER BY start_ts
                                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            ELSE min(objective_value) OVER (PARTITION BY tuning_job_name ORDER BY start_ts
                                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS best_so_far
FROM tuning_trials
