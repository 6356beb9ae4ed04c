-- Best value and earliest grid threshold reaching it, per batch and metric.
WITH scored AS (
    SELECT batch_id,
           (floor(least(amount, 3000.0::DOUBLE) / 10)
            + CASE WHEN newbalanceOrig = 0 THEN 100 ELSE 0 END
            + CASE WHEN type = 'TRANSFER' THEN 50 ELSE 0 END) / 512.0::DOUBLE AS score,
           isFraud AS label
    FROM txns WHERE isFraud IS NOT NULL AND amount IS NOT NULL
),
grid AS (
    SELECT i AS grid_index,
           CASE WHEN i = 98 THEN 0.99::DOUBLE ELSE i * ((0.99::DOUBLE - 0.01::DOUBLE) / 98) + 0.01::DOUBLE END AS threshold
    FROM range(99) AS r(i)
),
conf AS (
    SELECT s.batch_id, g.grid_index, g.threshold,
           count(*) FILTER (WHERE s.score >= g.threshold AND s.label = 1) AS tp,
           count(*) FILTER (WHERE s.score >= g.threshold AND s.label = 0) AS fp,
           count(*) FILTER (WHERE s.score < g.threshold AND s.label = 1) AS fn,
           count(*) FILTER (WHERE s.score < g.threshold AND s.label = 0) AS tn
    FROM scored s CROSS JOIN grid g GROUP BY ALL
),
metrics AS (
    SELECT *,
           CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
           CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
           CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1_score,
           CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy
    FROM conf
),
long_metrics AS (
    SELECT batch_id, grid_index, threshold, 'precision' AS metric, precision AS value FROM metrics
    UNION ALL SELECT batch_id, grid_index, threshold, 'recall', recall FROM metrics
    UNION ALL SELECT batch_id, grid_index, threshold, 'f1_score', f1_score FROM metrics
    UNION ALL SELECT batch_id, grid_index, threshold, 'accuracy', accuracy FROM metrics
),
best AS (
    SELECT batch_id, metric, value AS best_value, threshold AS best_threshold
    FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, metric ORDER BY value DESC, grid_index) AS r
          FROM long_metrics)
    WHERE r = 1
)
SELECT batch_id, metric, best_value, best_threshold FROM best
