-- Each landed batch's drift profile from its own bins.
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
bins_own AS (
    SELECT e.batch_id, e.feature_index, e.feature, b AS bin, e.edges[b + 1] AS lo, e.edges[b + 2] AS hi,
           b = len(e.edges) - 2 AS is_last
    FROM edges e, unnest(range(len(e.edges) - 1)) AS u(b) WHERE e.edges IS NOT NULL
),
hist_own AS (
    SELECT b.batch_id, b.feature_index, b.feature, b.bin, count(v.value) AS cnt
    FROM bins_own b LEFT JOIN vals v
      ON v.batch_id = b.batch_id AND v.feature_index = b.feature_index
     AND v.value >= b.lo AND (v.value < b.hi OR (b.is_last AND v.value <= b.hi))
    GROUP BY ALL
),
fl_own AS (
    SELECT *, greatest(cnt / greatest(sum(cnt) OVER w, 1), 1e-6::DOUBLE) AS fl
    FROM hist_own WINDOW w AS (PARTITION BY batch_id, feature_index)
),
sh_own AS (
    SELECT batch_id, feature_index, feature,
           list(fl / s ORDER BY bin) AS shares
    FROM (SELECT *, sum(fl) OVER (PARTITION BY batch_id, feature_index) AS s FROM fl_own)
    GROUP BY ALL
),
fmeans AS (SELECT batch_id, feature_index, feature, avg(value) AS mean FROM vals GROUP BY ALL),
profiles AS (
    SELECT r.batch_id, bt.dataset_version, CAST(r.n AS BIGINT) AS rows_count, r.rate AS positive_rate,
           (SELECT map_from_entries(list(struct_pack(k := m.feature, v := m.mean) ORDER BY m.feature_index))
              FROM fmeans m WHERE m.batch_id = r.batch_id) AS numeric_feature_means,
           (SELECT map_from_entries(list(struct_pack(k := e.feature, v := e.edges) ORDER BY e.feature_index))
              FROM edges e WHERE e.batch_id = r.batch_id AND e.edges IS NOT NULL) AS numeric_feature_bins,
           (SELECT map_from_entries(list(struct_pack(k := s.feature, v := s.shares) ORDER BY s.feature_index))
              FROM sh_own s WHERE s.batch_id = r.batch_id) AS numeric_feature_distributions
    FROM (SELECT batch_id, count(*) AS n, avg(isFraud) AS rate FROM typed GROUP BY batch_id) r
    LEFT JOIN batches bt ON bt.id = r.batch_id
)
SELECT * FROM profiles
