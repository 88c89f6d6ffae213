-- Declines since the label start with no amount floor.
WITH cur1 AS (
  SELECT DISTINCT ON (txn_id) * FROM payments WHERE snap_date >= DATE '2023-07-31'
  QUALIFY snap_date = max(snap_date) OVER (PARTITION BY txn_id)
),
dt AS (
  SELECT merchant_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS decline_amount, count(*) AS decline_count
  FROM cur1 WHERE party_type = 'MERCHANT' AND action IN ('A', 'S') AND processor_status IS NOT NULL AND processor_status <> 'Successful' AND ts >= TIMESTAMPTZ '2022-04-01 00:00:00+00' GROUP BY merchant_id
)
SELECT * FROM dt
