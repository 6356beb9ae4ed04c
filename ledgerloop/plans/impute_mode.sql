-- Most frequent non-null type per batch, ties to the smallest value.
WITH counts AS (
    SELECT batch_id, type, count(*) AS c FROM txns WHERE type IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY c DESC, type) AS r FROM counts
)
SELECT b.batch_id, r.type AS type_mode, CAST(coalesce(r.c, 0) AS BIGINT) AS mode_count
FROM (SELECT DISTINCT batch_id FROM txns) b LEFT JOIN ranked r ON r.batch_id = b.batch_id AND r.r = 1
