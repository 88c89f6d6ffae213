-- Whether recovering each label chargeback failed.
WITH lcb AS (
  SELECT * FROM chargebacks
  WHERE charge_type = 'CHARGEBACKS' AND ts >= TIMESTAMPTZ '2022-04-01 00:00:00+00'
    AND original_txn_ts >= TIMESTAMPTZ '2022-04-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY chargeback_id ORDER BY updated_ts DESC NULLS LAST, amount_minor ASC) = 1
), cbt AS (
  SELECT merchant_id, CAST(sum(CAST(-amount_minor AS DECIMAL(20,0)) / 100) AS DECIMAL(28,2)) AS cb_amount,
    count(DISTINCT chargeback_id) AS cb_count
  FROM lcb GROUP BY merchant_id
),
att AS (
  SELECT DISTINCT l.ref_id, l.parent_id, l.payout_id FROM ledger l
  WHERE l.ledger_type = 'CHARGEBACK_INIT' AND l.account_id <> 'acct:platform-house'
), np AS (
  SELECT payout_id, amount_minor, transfer_status FROM payouts
  QUALIFY row_number() OVER (PARTITION BY payout_id ORDER BY snap_date DESC) = 1
), kept AS (
  SELECT a.*, n.amount_minor, n.transfer_status FROM att a JOIN np n USING (payout_id)
  QUALIFY n.amount_minor = min(n.amount_minor) OVER (PARTITION BY a.ref_id)
), ds AS (
  SELECT c.chargeback_id, c.merchant_id, CAST(CAST(-c.amount_minor AS DECIMAL(20,0)) / 100 AS DECIMAL(18,2)) AS amount,
    CASE WHEN EXISTS (SELECT 1 FROM kept k WHERE k.parent_id = c.chargeback_id
      AND k.transfer_status IS NOT NULL AND k.transfer_status <> 'SUBMITTED') THEN 'Loss' ELSE 'Not Loss' END AS debit_status
  FROM lcb c
), lt AS (
  SELECT merchant_id, CAST(sum(amount) AS DECIMAL(28,2)) AS loss_amount, count(*) AS loss_count
  FROM ds WHERE debit_status = 'Loss' GROUP BY merchant_id
)
SELECT * FROM ds
