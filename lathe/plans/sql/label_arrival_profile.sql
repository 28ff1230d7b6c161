WITH inv AS (SELECT DISTINCT event_id, inference_id, event_ts FROM invocations WHERE inference_id IS NOT NULL),
lab AS (
    SELECT inference_id, label_ts, n_labels, corrected FROM (
        SELECT inference_id, label_ts,
               count(*) OVER (PARTITION BY inference_id) AS n_labels,
               min(label) OVER (PARTITION BY inference_id) <> max(label) OVER (PARTITION BY inference_id) AS corrected,
               row_number() OVER (PARTITION BY inference_id ORDER BY label_ts, label_id) AS rn
        FROM label_events
    ) WHERE rn = 1
),
j AS (
    SELECT CAST(timezone('UTC', i.event_ts) AS DATE) AS day,
           (epoch_us(l.label_ts) - epoch_us(i.event_ts)) / 3.6e9 AS delay_h,
           coalesce(l.corrected, false) AS corrected
    FROM inv i LEFT JOIN lab l USING (inference_id)
)
SELECT day, CAST(count(*) AS BIGINT) AS n_requests, CAST(count(delay_h) AS BIGINT) AS n_labelled,
       CAST(count(delay_h) AS DOUBLE) / count(*) AS labelled_share,
       CAST(count(CASE WHEN delay_h <= 72 THEN 1 END) AS DOUBLE) / count(*) AS share_within_72h,
       quantile_disc(delay_h, 0.5) AS median_delay_h,
       CAST(count(CASE WHEN corrected THEN 1 END) AS BIGINT) AS n_corrected
FROM j GROUP BY day
