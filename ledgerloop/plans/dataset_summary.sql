-- Raw, training and validation sizes and positive rates of each trainable batch.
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
),
quota_base AS (
    SELECT p.batch_id, p.label, p.n_c, t.n, CAST(ceil(0.2::DOUBLE * t.n) AS BIGINT) AS v
    FROM per_class p JOIN trainable t ON t.batch_id = p.batch_id WHERE t.reason IS NULL
),
quota_rank AS (
    SELECT *, (v * n_c) // n AS fl, (v * n_c) % n AS rem,
           v - sum((v * n_c) // n) OVER (PARTITION BY batch_id) AS left_over,
           row_number() OVER (PARTITION BY batch_id ORDER BY (v * n_c) % n DESC, label) AS rk
    FROM quota_base
),
quotas AS (
    SELECT batch_id, label, n_c, n, v, fl + CASE WHEN rk <= left_over THEN 1 ELSE 0 END AS q FROM quota_rank
)
SELECT batch_id, CAST(max(n) AS BIGINT) AS raw_rows, CAST(max(n) - max(v) AS BIGINT) AS train_rows,
       CAST(max(v) AS BIGINT) AS validation_rows,
       sum(n_c) FILTER (WHERE label = 1) / max(n) AS raw_positive_rate,
       (sum(n_c) FILTER (WHERE label = 1) - sum(q) FILTER (WHERE label = 1)) / (max(n) - max(v)) AS train_positive_rate,
       sum(q) FILTER (WHERE label = 1) / max(v) AS validation_positive_rate,
       ['step', 'amount', 'oldbalanceOrg', 'newbalanceOrig', 'oldbalanceDest', 'newbalanceDest', 'isFlaggedFraud', 'origin_balance_delta', 'destination_balance_delta', 'origin_balance_error', 'destination_balance_error'] AS numeric_features, ['type'] AS categorical_features
FROM quotas GROUP BY batch_id
