-- Every transaction as one feature vector, imputation and encoding fitted on the smallest batch.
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
),
fit AS (SELECT * FROM feat WHERE batch_id = (SELECT min(batch_id) FROM txns)),
m AS (SELECT coalesce(median(step), 0.0) AS m_step, coalesce(median(amount), 0.0) AS m_amount, coalesce(median(oldbalanceOrg), 0.0) AS m_oldbalanceOrg, coalesce(median(newbalanceOrig), 0.0) AS m_newbalanceOrig, coalesce(median(oldbalanceDest), 0.0) AS m_oldbalanceDest, coalesce(median(newbalanceDest), 0.0) AS m_newbalanceDest, coalesce(median(isFlaggedFraud), 0.0) AS m_isFlaggedFraud, coalesce(median(origin_balance_delta), 0.0) AS m_origin_balance_delta, coalesce(median(destination_balance_delta), 0.0) AS m_destination_balance_delta, coalesce(median(origin_balance_error), 0.0) AS m_origin_balance_error, coalesce(median(destination_balance_error), 0.0) AS m_destination_balance_error FROM fit),
mode AS (
    SELECT type FROM fit WHERE type IS NOT NULL GROUP BY type ORDER BY count(*) DESC, type LIMIT 1
),
cats AS (SELECT coalesce(list(DISTINCT type ORDER BY type) FILTER (WHERE type IS NOT NULL), []) AS categories,
                (SELECT type FROM mode) AS mode_type FROM fit)
SELECT f.batch_id, f.line_no,
       list_concat([coalesce(f.step, m.m_step), coalesce(f.amount, m.m_amount), coalesce(f.oldbalanceOrg, m.m_oldbalanceOrg), coalesce(f.newbalanceOrig, m.m_newbalanceOrig), coalesce(f.oldbalanceDest, m.m_oldbalanceDest), coalesce(f.newbalanceDest, m.m_newbalanceDest), coalesce(f.isFlaggedFraud, m.m_isFlaggedFraud), coalesce(f.origin_balance_delta, m.m_origin_balance_delta), coalesce(f.destination_balance_delta, m.m_destination_balance_delta), coalesce(f.origin_balance_error, m.m_origin_balance_error), coalesce(f.destination_balance_error, m.m_destination_balance_error)],
                   list_transform(c.categories,
                                  lambda k: CASE WHEN coalesce(f.type, c.mode_type) = k THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END)
       ) AS features,
       CAST(f.isFraud AS INTEGER) AS label
FROM feat f CROSS JOIN m CROSS JOIN cats c
