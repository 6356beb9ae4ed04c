-- How far each batch's mix of transaction types has moved from the reference batch's.
WITH ref AS (SELECT min(batch_id) AS id FROM txns),
counts AS (SELECT batch_id, type, count(*) AS n FROM txns WHERE type IS NOT NULL GROUP BY ALL),
ids AS (SELECT DISTINCT batch_id FROM txns),
cats AS (
    SELECT i.batch_id, c.type FROM ids i JOIN counts c ON c.batch_id = i.batch_id
    UNION
    SELECT i.batch_id, c.type FROM ids i, counts c, ref WHERE c.batch_id = ref.id
),
both_n AS (
    SELECT k.batch_id, k.type, coalesce(c.n, 0) AS cn, coalesce(r.n, 0) AS rn
    FROM cats k LEFT JOIN counts c ON c.batch_id = k.batch_id AND c.type = k.type
    LEFT JOIN counts r ON r.batch_id = (SELECT id FROM ref) AND r.type = k.type
),
floored AS (
    SELECT *, greatest(cn / greatest(sum(cn) OVER w, 1), 1e-6) AS cf, greatest(rn / greatest(sum(rn) OVER w, 1), 1e-6) AS rf
    FROM both_n WINDOW w AS (PARTITION BY batch_id)
),
shares AS (
    SELECT *, cf / sum(cf) OVER w AS cs, rf / sum(rf) OVER w AS rs FROM floored WINDOW w AS (PARTITION BY batch_id)
),
result AS (
    SELECT batch_id, CAST(sum(cn) AS BIGINT) AS typed_rows, CAST(sum(CASE WHEN rn = 0 THEN cn ELSE 0 END) AS BIGINT) AS unseen_rows,
           sum((cs - rs) * ln(cs / rs)) AS psi,
           list(struct_pack(type := type, reference_share := rs, current_share := cs) ORDER BY encode(type)) AS type_shares
    FROM shares GROUP BY batch_id
)
SELECT i.batch_id, coalesce(typed_rows, 0) AS typed_rows, coalesce(unseen_rows, 0) AS unseen_rows, coalesce(psi, 0) AS psi,
       coalesce(psi, 0) >= 0.2 AS drifted, coalesce(type_shares, []) AS type_shares
FROM ids i LEFT JOIN result USING (batch_id)
