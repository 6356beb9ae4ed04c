-- The current champion with its artifact paths and training batch.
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
SELECT model_version, reg_id, training_batch_id, dataset_version, primary_metric, model_path, metrics_path
FROM status WHERE status = 'best'
