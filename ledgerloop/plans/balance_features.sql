-- The two balance deltas and two balance errors of every transaction row.
WITH typed AS (
    SELECT batch_id, line_no, isFraud, type,
           CAST(step AS DOUBLE) AS step,
           CASE WHEN NOT isnan(amount) THEN amount END AS amount,
           CASE WHEN NOT isnan(oldbalanceOrg) THEN oldbalanceOrg END AS oldbalanceOrg,
           CASE WHEN NOT isnan(newbalanceOrig) THEN newbalanceOrig END AS newbalanceOrig,
           CASE WHEN NOT isnan(oldbalanceDest) THEN oldbalanceDest END AS oldbalanceDest,
           CASE WHEN NOT isnan(newbalanceDest) THEN newbalanceDest END AS newbalanceDest,
           CAST(isFlaggedFraud AS DOUBLE) AS isFlaggedFraud
    FROM txns
),
feat AS (
    SELECT *,
           oldbalanceOrg - newbalanceOrig AS origin_balance_delta,
           newbalanceDest - oldbalanceDest AS destination_balance_delta,
           (oldbalanceOrg - amount) - newbalanceOrig AS origin_balance_error,
           (oldbalanceDest + amount) - newbalanceDest AS destination_balance_error
    FROM typed
),
vals AS (
    SELECT batch_id, isFraud, s.i AS feature_index, s.f AS feature,
           CASE WHEN NOT isnan(s.v) THEN s.v END AS value
    FROM (SELECT batch_id, isFraud, unnest([
        {'i': 0, 'f': 'step', 'v': step},
        {'i': 1, 'f': 'amount', 'v': amount},
        {'i': 2, 'f': 'oldbalanceOrg', 'v': oldbalanceOrg},
        {'i': 3, 'f': 'newbalanceOrig', 'v': newbalanceOrig},
        {'i': 4, 'f': 'oldbalanceDest', 'v': oldbalanceDest},
        {'i': 5, 'f': 'newbalanceDest', 'v': newbalanceDest},
        {'i': 6, 'f': 'isFlaggedFraud', 'v': isFlaggedFraud},
        {'i': 7, 'f': 'origin_balance_delta', 'v': origin_balance_delta},
        {'i': 8, 'f': 'destination_balance_delta', 'v': destination_balance_delta},
        {'i': 9, 'f': 'origin_balance_error', 'v': origin_balance_error},
        {'i': 10, 'f': 'destination_balance_error', 'v': destination_balance_error}
    ]) AS s FROM feat)
)
SELECT batch_id, line_no, origin_balance_delta, destination_balance_delta, origin_balance_error,
       destination_balance_error
FROM feat
