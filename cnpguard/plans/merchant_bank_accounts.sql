-- Bank accounts of the newest snapshot resolved to their business.
WITH x AS (SELECT 1), acct AS (
  SELECT account_id, owner_id AS merchant_id FROM accounts
  WHERE owner_type = 'BUSINESS' AND snap_date = (SELECT max(snap_date) FROM accounts)
), mba AS (
  SELECT DISTINCT a.merchant_id, b.routing_number, b.account_name, b.bank_name, b.country, b.created_ts, b.fingerprint
  FROM bank_accounts b JOIN acct a USING (account_id)
  WHERE b.snap_date = (SELECT max(snap_date) FROM bank_accounts)
)
SELECT * FROM mba
