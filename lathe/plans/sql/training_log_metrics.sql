-- with: _log_metrics
, firsts AS (SELECT job_name, min(ts) AS first_ts FROM logs GROUP BY job_name),
b AS (SELECT *, date_trunc('minute', ts) AS window_start FROM metrics),
agg AS (
    SELECT job_name, metric, window_start, count(*) AS n_values, avg(value) AS mean_value FROM b
    GROUP BY job_name, metric, window_start
),
last AS (
    SELECT job_name, metric, window_start, value AS last_value FROM (
        SELECT *, row_number() OVER (PARTITION BY job_name, metric, window_start ORDER BY ts DESC, pos DESC, value DESC) AS rn FROM b
    ) WHERE rn = 1
)
SELECT agg.job_name, agg.metric, agg.window_start, CAST(n_values AS BIGINT) AS n_values, mean_value, last_value,
       (epoch_us(agg.window_start) - epoch_us(first_ts)) / 1e6 AS elapsed_seconds
FROM agg JOIN last USING (job_name, metric, window_start) JOIN firsts USING (job_name)
