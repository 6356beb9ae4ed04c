-- Per upload: how many of its lines an earlier upload already held, and which one most of them came from.
WITH l AS (
    SELECT u.upload_id, u.received_at,
           [step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud] AS line
    FROM uploads u JOIN upload_lines x USING (upload_id)
),
firsts AS (SELECT line, min(struct_pack(t := received_at, id := upload_id)) AS first FROM l GROUP BY line),
held AS (
    SELECT l.upload_id, f.first, count(*) AS n
    FROM l JOIN firsts f ON f.line IS NOT DISTINCT FROM l.line
    WHERE f.first.id <> l.upload_id GROUP BY ALL
),
best AS (SELECT upload_id, sum(n) AS n, first(first.id ORDER BY n DESC, first) AS source FROM held GROUP BY upload_id)
SELECT u.upload_id, (SELECT count(*) FROM l WHERE l.upload_id = u.upload_id) AS lines_count,
       CAST(coalesce(b.n, 0) AS BIGINT) AS repeated_lines, b.source AS source_upload_id
FROM uploads u LEFT JOIN best b USING (upload_id)
