-- Job transitions, model registrations by status at registration, predictions and their errors.
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY registered_at, reg_id) AS rk FROM registrations
),
promo AS (
    SELECT *, printf('v%03d', rk) AS model_version,
           coalesce(primary_metric > max(primary_metric) OVER (ORDER BY rk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS promoted
    FROM ranked
),
status AS (
    SELECT *, CASE WHEN promoted AND rk = (SELECT max(rk) FROM promo WHERE promoted) THEN 'best'
                   WHEN promoted THEN 'archived' ELSE 'validated' END AS status
    FROM promo
)
SELECT 'training_jobs' AS kind, status, CAST(count(*) AS BIGINT) AS n
FROM (SELECT DISTINCT * FROM job_events) WHERE status IN ('queued', 'completed', 'failed') GROUP BY status
UNION ALL
SELECT 'models_registered', CASE WHEN promoted THEN 'best' ELSE 'validated' END, CAST(count(*) AS BIGINT)
FROM promo GROUP BY ALL
UNION ALL
SELECT CASE WHEN coalesce(status < 400, false) THEN 'predictions' ELSE 'prediction_errors' END,
       CASE WHEN coalesce(status < 400, false) THEN 'ok' ELSE 'error' END, CAST(count(*) AS BIGINT)
FROM http_requests WHERE method = 'POST' AND path = '/predict' GROUP BY ALL
