-- Chargeback amount and distinct count in [t - N, t) for each horizon.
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
), lcb AS (
  SELECT merchant_id, chargeback_id, ts, CAST(-amount_minor AS DECIMAL(20,0)) / 100 AS amount FROM chargebacks
  WHERE snap_date >= DATE '2023-07-31' AND charge_type = 'CHARGEBACKS' AND ts >= TIMESTAMPTZ '2022-12-14 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY chargeback_id ORDER BY updated_ts DESC NULLS LAST, amount_minor ASC) = 1
)
SELECT s.merchant_id, s.txn_id,
  CAST(coalesce(sum(CASE WHEN e.ts >= s.ts - INTERVAL 24 HOUR THEN e.amount END), 0) AS DECIMAL(28,2)) AS cb_amount_1d,
  CAST(coalesce(sum(CASE WHEN e.ts >= s.ts - INTERVAL 72 HOUR THEN e.amount END), 0) AS DECIMAL(28,2)) AS cb_amount_3d,
  CAST(coalesce(sum(CASE WHEN e.ts >= s.ts - INTERVAL 168 HOUR THEN e.amount END), 0) AS DECIMAL(28,2)) AS cb_amount_7d,
  CAST(coalesce(sum(CASE WHEN e.ts >= s.ts - INTERVAL 336 HOUR THEN e.amount END), 0) AS DECIMAL(28,2)) AS cb_amount_14d,
  count(DISTINCT CASE WHEN e.ts >= s.ts - INTERVAL 24 HOUR THEN e.chargeback_id END) AS cb_count_1d,
  count(DISTINCT CASE WHEN e.ts >= s.ts - INTERVAL 72 HOUR THEN e.chargeback_id END) AS cb_count_3d,
  count(DISTINCT CASE WHEN e.ts >= s.ts - INTERVAL 168 HOUR THEN e.chargeback_id END) AS cb_count_7d,
  count(DISTINCT CASE WHEN e.ts >= s.ts - INTERVAL 336 HOUR THEN e.chargeback_id END) AS cb_count_14d
FROM spine s LEFT JOIN lcb e ON e.merchant_id = s.merchant_id AND e.ts < s.ts AND e.ts >= s.ts - INTERVAL 336 HOUR
GROUP BY s.merchant_id, s.txn_id
