WITH t AS (
  SELECT *, CASE WHEN isfinite(amount) THEN amount ELSE 0 END AS added FROM txns
)
SELECT batch_id, line_no,
       CASE WHEN step IS NOT NULL AND nameOrig IS NOT NULL THEN count(*) OVER sent END AS sent_count,
       CASE WHEN step IS NOT NULL AND nameOrig IS NOT NULL THEN round(coalesce(sum(added) OVER sent, 0), 2) END AS sent_amount,
       CASE WHEN step IS NOT NULL AND nameDest IS NOT NULL THEN count(*) OVER received END AS received_count,
       CASE WHEN step IS NOT NULL AND nameDest IS NOT NULL THEN round(coalesce(sum(added) OVER received, 0), 2) END AS received_amount,
       CASE WHEN step IS NOT NULL AND nameDest IS NOT NULL THEN count(DISTINCT nameOrig) OVER received END AS received_senders
FROM t
WINDOW sent AS (PARTITION BY nameOrig ORDER BY step RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING),
       received AS (PARTITION BY nameDest ORDER BY step RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)
