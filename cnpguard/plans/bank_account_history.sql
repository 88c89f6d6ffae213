-- Distinct bank fingerprints first seen strictly before each spine payment.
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
), acct AS (
  SELECT account_id, owner_id AS merchant_id FROM accounts
  WHERE owner_type = 'BUSINESS' AND snap_date = (SELECT max(snap_date) FROM accounts)
), mba AS (
  SELECT DISTINCT a.merchant_id, b.routing_number, b.account_name, b.bank_name, b.country, b.created_ts, b.fingerprint
  FROM bank_accounts b JOIN acct a USING (account_id)
  WHERE b.snap_date = (SELECT max(snap_date) FROM bank_accounts)
)
SELECT s.merchant_id, s.txn_id, count(f.fingerprint) AS bank_account_count
FROM spine s LEFT JOIN (
  SELECT merchant_id, fingerprint, min(created_ts) AS first_ts FROM mba
  WHERE fingerprint IS NOT NULL AND created_ts IS NOT NULL GROUP BY 1, 2
) f ON f.merchant_id = s.merchant_id AND f.first_ts < s.ts
GROUP BY s.merchant_id, s.txn_id
