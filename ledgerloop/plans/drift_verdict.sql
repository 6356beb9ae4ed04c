-- Drift verdict of every batch against the reference batch, with per-feature results.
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
mm AS (
    SELECT batch_id, feature_index, feature, min(value) AS mn, max(value) AS mx
    FROM vals GROUP BY batch_id, feature_index, feature
),
edges AS (
    SELECT batch_id, feature_index, feature, mn, mx,
           CASE WHEN mn IS NULL THEN NULL
                WHEN abs(mn - mx) <= 1e-8::DOUBLE + 1e-5::DOUBLE * abs(mx) THEN
                     [mn - CASE WHEN abs(mn) <= 1e-8::DOUBLE THEN 1.0::DOUBLE ELSE 0.1::DOUBLE * abs(mn) END,
                      mx + CASE WHEN abs(mn) <= 1e-8::DOUBLE THEN 1.0::DOUBLE ELSE 0.1::DOUBLE * abs(mn) END]
                ELSE list_transform(range(11), lambda i: CASE WHEN i = 10 THEN mx ELSE i * ((mx - mn) / 10) + mn END)
           END AS edges
    FROM mm
),
pairs AS (
    SELECT DISTINCT t.batch_id, (SELECT min(id) FROM batches) AS ref_id FROM txns t
),
bins AS (
    SELECT p.batch_id, p.ref_id, e.feature_index, e.feature, b AS bin,
           e.edges[b + 1] AS lo, e.edges[b + 2] AS hi, b = len(e.edges) - 2 AS is_last
    FROM pairs p JOIN edges e ON e.batch_id = p.ref_id, unnest(range(len(e.edges) - 1)) AS u(b)
    WHERE e.edges IS NOT NULL
),
hist AS (
    SELECT b.batch_id, b.ref_id, b.feature_index, b.feature, b.bin, b.lo, b.hi, count(v.value) AS cnt
    FROM bins b LEFT JOIN vals v
      ON v.batch_id = b.batch_id AND v.feature_index = b.feature_index
     AND v.value >= b.lo AND (v.value < b.hi OR (b.is_last AND v.value <= b.hi))
    GROUP BY ALL
),
rhist AS (
    SELECT b.batch_id, b.ref_id, b.feature_index, b.bin, count(v.value) AS cnt
    FROM bins b LEFT JOIN vals v
      ON v.batch_id = b.ref_id AND v.feature_index = b.feature_index
     AND v.value >= b.lo AND (v.value < b.hi OR (b.is_last AND v.value <= b.hi))
    GROUP BY ALL
),
floored AS (
    SELECT h.*, greatest(h.cnt / greatest(sum(h.cnt) OVER w, 1), 1e-6::DOUBLE) AS cfl,
           greatest(r.cnt / greatest(sum(r.cnt) OVER w, 1), 1e-6::DOUBLE) AS rfl
    FROM hist h JOIN rhist r USING (batch_id, ref_id, feature_index, bin)
    WINDOW w AS (PARTITION BY h.batch_id, h.ref_id, h.feature_index)
),
shares AS (
    SELECT *, cfl / sum(cfl) OVER w AS share, rfl / sum(rfl) OVER w AS ref_share
    FROM floored WINDOW w AS (PARTITION BY batch_id, ref_id, feature_index)
),
psi AS (
    SELECT batch_id, ref_id, feature_index, sum((share - ref_share) * ln(share / ref_share)) AS psi
    FROM shares GROUP BY ALL
),
means AS (
    SELECT batch_id, feature_index, avg(value) AS mean, count(*) AS n_rows FROM vals GROUP BY ALL
),
rates AS (
    SELECT batch_id, avg(isFraud) AS rate, count(*) AS n_rows FROM typed GROUP BY ALL
),
per_feature AS (
    SELECT p.batch_id, p.ref_id, f.feature_index, f.feature, ps.psi,
           CASE WHEN e.edges IS NOT NULL THEN
                (SELECT count(*) FROM vals v WHERE v.batch_id = p.batch_id AND v.feature_index = f.feature_index
                   AND (v.value < e.edges[1] OR v.value > e.edges[len(e.edges)])) END AS out_of_range_rows,
           rm.mean AS reference_mean, cm.mean AS current_mean, cm.mean - rm.mean AS mean_delta
    FROM pairs p
    CROSS JOIN (SELECT DISTINCT feature_index, feature FROM vals) f
    LEFT JOIN edges e ON e.batch_id = p.ref_id AND e.feature_index = f.feature_index
    LEFT JOIN psi ps ON ps.batch_id = p.batch_id AND ps.ref_id = p.ref_id AND ps.feature_index = f.feature_index
    LEFT JOIN means rm ON rm.batch_id = p.ref_id AND rm.feature_index = f.feature_index
    LEFT JOIN means cm ON cm.batch_id = p.batch_id AND cm.feature_index = f.feature_index
),
verdict AS (
    SELECT p.batch_id, p.ref_id,
           CAST(coalesce(cr.n_rows, 0) AS BIGINT) AS current_rows_count,
           rr.rate AS reference_positive_rate, cr.rate AS current_positive_rate,
           abs(cr.rate - rr.rate) AS positive_rate_delta,
           (SELECT max(psi) FROM per_feature q WHERE q.batch_id = p.batch_id AND q.ref_id = p.ref_id) AS max_feature_psi,
           (SELECT CAST(sum(out_of_range_rows) AS BIGINT) FROM per_feature q WHERE q.batch_id = p.batch_id AND q.ref_id = p.ref_id) AS out_of_range_rows,
           (SELECT list(struct_pack(feature_name := feature, psi := psi, reference_mean := reference_mean,
                                    current_mean := current_mean, mean_delta := mean_delta) ORDER BY feature_index)
            FROM per_feature q WHERE q.batch_id = p.batch_id AND q.ref_id = p.ref_id) AS feature_results
    FROM pairs p
    LEFT JOIN rates cr ON cr.batch_id = p.batch_id
    LEFT JOIN rates rr ON rr.batch_id = p.ref_id
),
verdicts AS (
    SELECT *, CASE WHEN max_feature_psi IS NULL THEN NULL
                   ELSE max_feature_psi >= 0.2::DOUBLE OR coalesce(positive_rate_delta >= 0.05::DOUBLE, false) END AS degraded
    FROM verdict
)
SELECT batch_id, current_rows_count, max_feature_psi, positive_rate_delta, out_of_range_rows, degraded,
       feature_results
FROM verdicts
