WITH RECURSIVE frauds AS (
  SELECT coalesce(nameOrig, nameDest) AS a, coalesce(nameDest, nameOrig) AS b, CASE WHEN isfinite(amount) THEN amount ELSE 0 END AS amount
  FROM txns WHERE isFraud = 1 AND coalesce(nameOrig, nameDest) IS NOT NULL
), links AS (
  SELECT a, b FROM frauds UNION SELECT b, a FROM frauds
), reached AS (
  SELECT a AS account, a AS other FROM links
  UNION
  SELECT r.account, l.b FROM reached r JOIN links l ON l.a = r.other
), rings AS (
  SELECT account, min(other) AS ring_id FROM reached GROUP BY account
), totals AS (
  SELECT ring_id, count(*) AS ring_frauds, round(sum(amount), 2) AS ring_amount
  FROM frauds JOIN rings ON account = a GROUP BY ring_id
)
SELECT account, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_accounts, ring_frauds, ring_amount
FROM rings JOIN totals USING (ring_id)
