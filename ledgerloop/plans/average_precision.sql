-- Step-wise average precision per batch of the balance-rule score.
WITH scored AS (
    SELECT batch_id,
           (floor(least(amount, 3000.0::DOUBLE) / 10)
            + CASE WHEN newbalanceOrig = 0 THEN 100 ELSE 0 END
            + CASE WHEN type = 'TRANSFER' THEN 50 ELSE 0 END) / 512.0::DOUBLE AS score,
           isFraud AS label
    FROM txns WHERE isFraud IS NOT NULL AND amount IS NOT NULL
),
per_score AS (
    SELECT batch_id, score, sum(label) AS p, count(*) - sum(label) AS n FROM scored GROUP BY ALL
),
running AS (
    SELECT *, sum(p) OVER w AS tp, sum(n) OVER w AS fp, sum(p) OVER g AS big_p, sum(n) OVER g AS big_n
    FROM per_score
    WINDOW w AS (PARTITION BY batch_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           g AS (PARTITION BY batch_id)
),
aucs AS (
    SELECT batch_id, CAST(max(big_p) AS BIGINT) AS n_positive, CAST(max(big_n) AS BIGINT) AS n_negative,
           CASE WHEN max(big_p) > 0 AND max(big_n) > 0
                THEN sum(n * (tp - p / 2.0)) / (max(big_p) * max(big_n)) END AS roc_auc,
           CASE WHEN max(big_p) > 0 AND max(big_n) > 0
                THEN sum((p / big_p) * tp / (tp + fp)) END AS pr_auc
    FROM running GROUP BY batch_id
)
SELECT batch_id, pr_auc FROM aucs
