-- Bank account that each spine payment's merchant had before the payment, by a range join.
WITH cur AS (
  SELECT DISTINCT ON (txn_id) * FROM (SELECT * FROM payments WHERE snap_date >= DATE '2023-07-31'
    QUALIFY snap_date = max(snap_date) OVER (PARTITION BY txn_id))
), spine AS (
  SELECT txn_id, merchant_id, ts FROM cur
  WHERE is_gpv AND party_type = 'MERCHANT' AND presence IS NOT NULL AND presence <> 'Present'
    AND ts >= TIMESTAMPTZ '2023-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2023-08-01 00:00:00+00'
    AND txn_id IN (SELECT txn_id FROM tenders WHERE region = 'US' AND parent_id IS NULL
      AND snap_date = (SELECT max(snap_date) FROM tenders WHERE region = 'US'))
), acct AS (
  SELECT account_id, owner_id AS merchant_id FROM accounts
  WHERE owner_type = 'BUSINESS' AND snap_date = (SELECT max(snap_date) FROM accounts)
), mba AS (
  SELECT a.merchant_id, b.routing_number, b.created_ts, b.fingerprint
  FROM bank_accounts b JOIN acct a USING (account_id)
  WHERE b.snap_date = (SELECT max(snap_date) FROM bank_accounts)
), chosen AS (
  SELECT s.txn_id, s.merchant_id, b.created_ts,
    CASE WHEN length(b.routing_number) < 9 THEN lpad(b.routing_number, 9, '0') ELSE b.routing_number END AS r
  FROM spine s LEFT JOIN mba b ON b.merchant_id = s.merchant_id AND b.created_ts < s.ts
  QUALIFY row_number() OVER (PARTITION BY s.txn_id
    ORDER BY b.created_ts DESC NULLS LAST, b.fingerprint DESC NULLS LAST, b.routing_number DESC NULLS LAST) = 1
)
SELECT txn_id, merchant_id, r AS routing_number,
  CAST(CASE WHEN r IN ('934120587', '918772046', '027415539', '961308274', '945501863', '083326190',
    '972014458', '913640725', '958273019', '036918402', '989154367', '924780531') THEN 0
    WHEN r IS NULL THEN 1 ELSE 2 END AS INTEGER) AS routing_risk,
  created_ts AS account_created_ts
FROM chosen
