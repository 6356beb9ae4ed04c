-- Whether each catalogued batch can be trained on, and the first reason it cannot.
WITH per_class AS (
    SELECT batch_id, isFraud AS label, count(*) AS n_c FROM txns GROUP BY ALL
),
per_batch AS (
    SELECT b.id AS batch_id,
           coalesce(sum(p.n_c), 0) AS n,
           coalesce(sum(p.n_c) FILTER (WHERE p.label = 1), 0) AS n_positive,
           coalesce(sum(p.n_c) FILTER (WHERE p.label IS NULL), 0) AS n_null_label,
           count(p.label) AS n_classes,
           min(p.n_c) FILTER (WHERE p.label IS NOT NULL) AS smallest
    FROM batches b LEFT JOIN per_class p ON p.batch_id = b.id
    GROUP BY b.id
),
trainable AS (
    SELECT batch_id, n, n_positive, n_null_label,
           CASE WHEN n = 0 THEN 'no_rows'
                WHEN n_null_label > 0 THEN 'null_label'
                WHEN n_classes < 2 THEN 'one_class'
                WHEN smallest < 2 THEN 'class_too_small'
                WHEN ceil(0.2::DOUBLE * n) < 2 OR n - ceil(0.2::DOUBLE * n) < 2 THEN 'split_too_small' END AS reason
    FROM per_batch
)
SELECT batch_id, CAST(n AS BIGINT) AS rows_count, CAST(n_positive AS BIGINT) AS n_positive,
       CAST(n_null_label AS BIGINT) AS n_null_label, reason IS NULL AS trainable, reason
FROM trainable
