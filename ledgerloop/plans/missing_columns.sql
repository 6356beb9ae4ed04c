-- Columns each input contract needs that an upload's header lacks.
WITH contracts AS (
    SELECT * FROM (VALUES ('ingest', ['step', 'type', 'amount', 'nameOrig', 'oldbalanceOrg', 'newbalanceOrig', 'nameDest', 'oldbalanceDest', 'newbalanceDest', 'isFraud', 'isFlaggedFraud']), ('training', ['amount', 'isFlaggedFraud', 'isFraud', 'newbalanceDest', 'newbalanceOrig', 'oldbalanceDest', 'oldbalanceOrg', 'step', 'type']), ('monitoring', ['step', 'amount', 'oldbalanceOrg', 'newbalanceOrig', 'oldbalanceDest', 'newbalanceDest', 'isFlaggedFraud', 'isFraud']))
        AS t(contract, needed)
)
SELECT u.upload_id, k.contract,
       list_filter(k.needed, lambda c: NOT list_contains(u.header, c)) AS missing,
       CAST(len(list_filter(k.needed, lambda c: NOT list_contains(u.header, c))) AS BIGINT) AS n_missing
FROM uploads u CROSS JOIN contracts k
WHERE u.header IS NOT NULL
