-- Shared prefix: one row per distinct successful request with a parseable score, joined to its final label.
WITH inv AS (
    SELECT DISTINCT event_id, endpoint, model_version, inference_id, event_ts, status_code, response_body
    FROM invocations
    WHERE status_code = 200 AND inference_id IS NOT NULL
),
pred AS (
    SELECT *,
           CASE WHEN starts_with(trim(response_body), '{')
                THEN TRY_CAST(json_extract_string(trim(response_body), '$.predictions[0].score') AS DOUBLE)
                ELSE TRY_CAST(trim(response_body) AS DOUBLE) END AS score
    FROM inv
),
lab AS (
    SELECT inference_id, label FROM (
        SELECT inference_id, label,
               row_number() OVER (PARTITION BY inference_id ORDER BY label_ts DESC, label_id DESC) AS rn
        FROM label_events WHERE inference_id IS NOT NULL
    ) WHERE rn = 1
),
scored AS (
    SELECT p.event_id, p.endpoint, p.model_version, p.event_ts, p.score, l.label,
           CAST(p.score >= 0.5 AS INTEGER) AS pred
    FROM pred p JOIN lab l USING (inference_id)
    WHERE p.score IS NOT NULL
)
