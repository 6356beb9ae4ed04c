WITH hours AS (
  SELECT id AS batch_id, 1 + (epoch_us(created_at) - epoch_us(TIMESTAMP '2024-03-01')) // 3600000000 AS batch_hour FROM batches
)
SELECT h.batch_id, h.batch_hour, count(t.batch_id) AS rows_count,
       count(*) FILTER (WHERE t.step < h.batch_hour - 24) AS late_rows,
       min(t.step) FILTER (WHERE t.step < h.batch_hour - 24) AS earliest_step
FROM hours h LEFT JOIN txns t USING (batch_id)
GROUP BY ALL
