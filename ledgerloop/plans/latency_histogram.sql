-- Cumulative duration histograms of service requests, predictions and training jobs.
WITH w AS (
    SELECT DISTINCT * FROM job_events
),
o AS (
    SELECT *, CASE status WHEN 'queued' THEN 0 WHEN 'running' THEN 1 WHEN 'failed' THEN 2
                          WHEN 'completed' THEN 3 ELSE 4 END AS r
    FROM w
),
s AS (
    SELECT job_id,
           last(status ORDER BY event_at, r) AS status,
           first(job_type ORDER BY event_at, r) FILTER (WHERE job_type IS NOT NULL) AS job_type,
           first(batch_id ORDER BY event_at, r) FILTER (WHERE batch_id IS NOT NULL) AS batch_id,
           first(dataset_version ORDER BY event_at, r) FILTER (WHERE dataset_version IS NOT NULL) AS dataset_version,
           coalesce(min(event_at) FILTER (WHERE status = 'queued'), min(event_at)) AS created_at,
           coalesce(max(event_at) FILTER (WHERE status = 'running'), min(event_at) FILTER (WHERE status = 'failed')) AS started_at,
           max(event_at) FILTER (WHERE status IN ('completed', 'failed')) AS finished_at,
           last(error_message ORDER BY event_at, r) FILTER (WHERE status = 'failed') AS last_error,
           max(struct_pack(t := event_at, r := r)) FILTER (WHERE status = 'failed') AS last_fail,
           max(struct_pack(t := event_at, r := r)) FILTER (WHERE status = 'completed') AS last_done,
           last(run_id ORDER BY event_at, r) FILTER (WHERE status = 'completed') AS run_id
    FROM o GROUP BY job_id
),
state AS (
    SELECT job_id, job_type, batch_id, dataset_version, status, created_at, started_at, finished_at,
           CASE WHEN last_done IS NOT NULL AND last_done > last_fail THEN NULL ELSE last_error END AS error_message,
           run_id
    FROM s
),
http AS (SELECT method, regexp_replace(regexp_replace(path, '/jobs/[^/]+', '/jobs/{job_id}', 'g'), '/models/[^/]+', '/models/{model_version}', 'g') AS endpoint, path, status, duration_s FROM http_requests),
pred AS (SELECT * FROM http WHERE method = 'POST' AND path = '/predict' AND status < 400),
train AS (
    SELECT CAST(NULL AS VARCHAR) AS method, CAST(NULL AS VARCHAR) AS endpoint,
           (epoch_us(finished_at) - epoch_us(started_at)) / 1000000.0 AS seconds
    FROM state WHERE status = 'completed' AND finished_at IS NOT NULL AND started_at IS NOT NULL
)
SELECT 'request' AS series, method, endpoint, b AS le,
       CAST(count(*) FILTER (WHERE duration_s <= b) AS BIGINT) AS bucket_count,
       CAST(count(*) AS BIGINT) AS total_count, sum(duration_s) AS total_sum
FROM http, unnest([0.01::DOUBLE, 0.05::DOUBLE, 0.1::DOUBLE, 0.25::DOUBLE, 0.5::DOUBLE, 1.0::DOUBLE, 2.5::DOUBLE, 5.0::DOUBLE, 10.0::DOUBLE, 'inf'::DOUBLE]) AS u(b)
GROUP BY ALL
UNION ALL
SELECT 'prediction' AS series, method, endpoint, b AS le,
       CAST(count(*) FILTER (WHERE duration_s <= b) AS BIGINT) AS bucket_count,
       CAST(count(*) AS BIGINT) AS total_count, sum(duration_s) AS total_sum
FROM pred, unnest([0.001::DOUBLE, 0.005::DOUBLE, 0.01::DOUBLE, 0.025::DOUBLE, 0.05::DOUBLE, 0.1::DOUBLE, 0.25::DOUBLE, 0.5::DOUBLE, 1.0::DOUBLE, 'inf'::DOUBLE]) AS u(b)
GROUP BY ALL
UNION ALL
SELECT 'training' AS series, method, endpoint, b AS le,
       CAST(count(*) FILTER (WHERE seconds <= b) AS BIGINT) AS bucket_count,
       CAST(count(*) AS BIGINT) AS total_count, sum(seconds) AS total_sum
FROM train, unnest([10.0::DOUBLE, 30.0::DOUBLE, 60.0::DOUBLE, 120.0::DOUBLE, 300.0::DOUBLE, 600.0::DOUBLE, 1200.0::DOUBLE, 3600.0::DOUBLE, 'inf'::DOUBLE]) AS u(b)
GROUP BY ALL
