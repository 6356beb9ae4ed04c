-- Landed rows of every catalogued batch.
SELECT batch_id, line_no, step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest,
       oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud
FROM txns WHERE batch_id IN (SELECT id FROM batches)
