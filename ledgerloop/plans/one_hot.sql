-- Type indicators over the sorted distinct types of the smallest batch.
WITH cats AS (
    SELECT list(DISTINCT type ORDER BY type) FILTER (WHERE type IS NOT NULL) AS categories
    FROM txns WHERE batch_id = (SELECT min(batch_id) FROM txns)
)
SELECT t.batch_id, t.line_no, coalesce(c.categories, []) AS categories,
       list_transform(coalesce(c.categories, []), lambda k: CASE WHEN t.type = k THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS type_vector
FROM txns t CROSS JOIN cats c
