-- Card-not-present successful volume and count in [t - N, t) for each horizon.
WITH spine AS (
WITH cur AS (
  SELECT * FROM payments WHERE snap_date >= DATE '2023-07-31'
  QUALIFY snap_date = max(snap_date) OVER (PARTITION BY txn_id)
), cur1 AS (
  SELECT DISTINCT ON (txn_id) * FROM cur
), tnd AS (
  SELECT txn_id, min(txn_uuid) AS txn_uuid FROM tenders
  WHERE region = 'US' AND parent_id IS NULL
    AND snap_date = (SELECT max(snap_date) FROM tenders WHERE region = 'US')
  GROUP BY txn_id
)
SELECT p.merchant_id, p.txn_id, t.txn_uuid, p.ts, p.amount
FROM cur1 p JOIN tnd t USING (txn_id)
WHERE p.is_gpv AND p.party_type = 'MERCHANT' AND p.presence IS NOT NULL AND p.presence <> 'Present'
  AND p.ts >= TIMESTAMPTZ '2023-01-01 00:00:00+00' AND p.ts < TIMESTAMPTZ '2023-08-01 00:00:00+00'
), cur1 AS (
  SELECT DISTINCT ON (txn_id) * FROM payments WHERE snap_date >= DATE '2023-07-31'
  QUALIFY snap_date = max(snap_date) OVER (PARTITION BY txn_id)
)
SELECT s.merchant_id, s.txn_id,
  CAST(coalesce(sum(CASE WHEN e.ts >= s.ts - INTERVAL 24 HOUR THEN e.amount END), 0) AS DECIMAL(28,2)) AS gpv_amount_1d,
  CAST(coalesce(sum(CASE WHEN e.ts >= s.ts - INTERVAL 72 HOUR THEN e.amount END), 0) AS DECIMAL(28,2)) AS gpv_amount_3d,
  CAST(coalesce(sum(CASE WHEN e.ts >= s.ts - INTERVAL 168 HOUR THEN e.amount END), 0) AS DECIMAL(28,2)) AS gpv_amount_7d,
  CAST(coalesce(sum(CASE WHEN e.ts >= s.ts - INTERVAL 336 HOUR THEN e.amount END), 0) AS DECIMAL(28,2)) AS gpv_amount_14d,
  count(CASE WHEN e.ts >= s.ts - INTERVAL 24 HOUR THEN 1 END) AS gpv_count_1d,
  count(CASE WHEN e.ts >= s.ts - INTERVAL 72 HOUR THEN 1 END) AS gpv_count_3d,
  count(CASE WHEN e.ts >= s.ts - INTERVAL 168 HOUR THEN 1 END) AS gpv_count_7d,
  count(CASE WHEN e.ts >= s.ts - INTERVAL 336 HOUR THEN 1 END) AS gpv_count_14d
FROM spine s LEFT JOIN (SELECT * FROM cur1 WHERE is_gpv AND party_type = 'MERCHANT' AND presence IS NOT NULL AND presence <> 'Present') e
  ON e.merchant_id = s.merchant_id AND e.ts < s.ts AND e.ts >= s.ts - INTERVAL 336 HOUR
GROUP BY s.merchant_id, s.txn_id
