-- Disagreements between catalog, landed rows, jobs and registered models.
WITH landed AS (SELECT batch_id, count(*) AS n FROM txns GROUP BY batch_id)
SELECT 'rows_mismatch' AS "check", CAST(b.id AS VARCHAR) AS entity,
       'catalog=' || b.rows_count || ' landed=' || coalesce(l.n, 0) AS detail
FROM batches b LEFT JOIN landed l ON l.batch_id = b.id WHERE b.rows_count <> coalesce(l.n, 0)
UNION ALL
SELECT 'unlanded_batch', CAST(b.id AS VARCHAR), NULL FROM batches b
WHERE b.id NOT IN (SELECT batch_id FROM landed)
UNION ALL
SELECT 'orphan_rows', CAST(l.batch_id AS VARCHAR), NULL FROM landed l
WHERE l.batch_id NOT IN (SELECT id FROM batches)
UNION ALL
SELECT 'model_unknown_batch', CAST(r.reg_id AS VARCHAR), NULL FROM registrations r
WHERE r.training_batch_id NOT IN (SELECT id FROM batches)
UNION ALL
SELECT DISTINCT 'job_unknown_batch', j.job_id, NULL FROM job_events j
WHERE j.batch_id IS NOT NULL AND j.batch_id NOT IN (SELECT id FROM batches)
UNION ALL
SELECT DISTINCT 'run_without_model', j.run_id, NULL FROM job_events j
WHERE j.run_id IS NOT NULL AND j.run_id NOT IN (SELECT run_id FROM registrations WHERE run_id IS NOT NULL)
UNION ALL
SELECT 'model_without_job', CAST(r.reg_id AS VARCHAR), NULL FROM registrations r
WHERE r.run_id IS NULL OR r.run_id NOT IN (SELECT run_id FROM job_events WHERE run_id IS NOT NULL)
