-- Each job request's explicit batch, else the newest batch of its version at request time.
WITH ordered AS (
    SELECT *, CASE status WHEN 'queued' THEN 0 WHEN 'running' THEN 1 WHEN 'failed' THEN 2
                          WHEN 'completed' THEN 3 ELSE 4 END AS r
    FROM job_events
),
req AS (
    SELECT job_id, min(event_at) AS requested_at,
           first(batch_id ORDER BY event_at, r) FILTER (WHERE batch_id IS NOT NULL) AS requested_batch_id,
           first(dataset_version ORDER BY event_at, r) FILTER (WHERE dataset_version IS NOT NULL) AS dataset_version
    FROM ordered GROUP BY job_id
)
SELECT q.job_id, q.requested_at, q.requested_batch_id, q.dataset_version,
       CASE WHEN q.requested_batch_id IS NOT NULL THEN (SELECT id FROM batches WHERE id = q.requested_batch_id)
            WHEN q.dataset_version IS NOT NULL THEN
                 (SELECT id FROM batches b WHERE b.dataset_version = q.dataset_version AND b.created_at <= q.requested_at
                  ORDER BY b.created_at DESC, b.id DESC LIMIT 1) END AS resolved_batch_id,
       CASE WHEN q.requested_batch_id IS NOT NULL THEN
                 CASE WHEN EXISTS (SELECT 1 FROM batches WHERE id = q.requested_batch_id) THEN 'explicit' ELSE 'unknown_batch' END
            WHEN q.dataset_version IS NOT NULL AND EXISTS (
                 SELECT 1 FROM batches b WHERE b.dataset_version = q.dataset_version AND b.created_at <= q.requested_at)
                 THEN 'latest_of_version'
            ELSE 'unresolved' END AS resolution
FROM req q
