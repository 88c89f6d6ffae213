-- Routing number of each merchant's latest bank account and its watch-list code.
WITH x AS (SELECT 1), acct AS (
  SELECT account_id, owner_id AS merchant_id FROM accounts
  WHERE owner_type = 'BUSINESS' AND snap_date = (SELECT max(snap_date) FROM accounts)
), mba AS (
  SELECT DISTINCT a.merchant_id, b.routing_number, b.account_name, b.bank_name, b.country, b.created_ts, b.fingerprint
  FROM bank_accounts b JOIN acct a USING (account_id)
  WHERE b.snap_date = (SELECT max(snap_date) FROM bank_accounts)
), latest AS (
  SELECT merchant_id, CASE WHEN length(routing_number) < 9 THEN lpad(routing_number, 9, '0') ELSE routing_number END AS r
  FROM mba QUALIFY row_number() OVER (PARTITION BY merchant_id
    ORDER BY created_ts DESC NULLS LAST, fingerprint DESC NULLS LAST, routing_number DESC NULLS LAST) = 1
)
SELECT merchant_id, r AS routing_number,
  CAST(CASE WHEN r IN ('934120587', '918772046', '027415539', '961308274', '945501863', '083326190',
    '972014458', '913640725', '958273019', '036918402', '989154367', '924780531') THEN 0
    WHEN r IS NULL THEN 1 ELSE 2 END AS INTEGER) AS routing_risk
FROM latest
