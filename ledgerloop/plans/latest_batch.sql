-- Newest uploaded batch per dataset version, and overall.
WITH b AS (SELECT * FROM batches WHERE status = 'uploaded'),
ranked AS (
    SELECT dataset_version, id, created_at,
           row_number() OVER (PARTITION BY dataset_version ORDER BY created_at DESC, id DESC) AS r,
           row_number() OVER (ORDER BY created_at DESC, id DESC) AS r_all
    FROM b
)
SELECT dataset_version, id AS batch_id, created_at FROM ranked WHERE r = 1
UNION ALL
SELECT NULL, id, created_at FROM ranked WHERE r_all = 1
