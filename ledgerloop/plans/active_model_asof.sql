-- The champion at each scoring request's arrival time.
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
SELECT p.request_id, p.received_at,
       (SELECT s.reg_id FROM status s WHERE s.promoted AND s.registered_at <= p.received_at ORDER BY s.rk DESC LIMIT 1) AS reg_id,
       (SELECT s.model_version FROM status s WHERE s.promoted AND s.registered_at <= p.received_at ORDER BY s.rk DESC LIMIT 1) AS model_version
FROM predict_requests p
