-- Submitted positive payouts of spine merchants resolved to the owning business.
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
), mp AS (
  SELECT DISTINCT a.merchant_id, p.payout_id, p.ts, CAST(CAST(p.amount_minor AS DECIMAL(20,0)) / 100 AS DECIMAL(18,2)) AS amount
  FROM payouts p JOIN acct a USING (account_id)
  WHERE p.snap_date = (SELECT max(snap_date) FROM payouts) AND p.transfer_status = 'SUBMITTED'
    AND p.amount_minor > 0 AND p.account_id <> 'acct:platform-house'
    AND a.merchant_id IN (SELECT merchant_id FROM spine)
)
SELECT * FROM mp
