-- Merchants per label and their share.
WITH cur1 AS (
  SELECT DISTINCT ON (txn_id) * FROM payments WHERE snap_date >= DATE '2023-07-31'
  QUALIFY snap_date = max(snap_date) OVER (PARTITION BY txn_id)
),
gpv AS (
  SELECT merchant_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS gpv_amount, count(*) AS gpv_count
  FROM cur1 WHERE is_gpv AND party_type = 'MERCHANT' AND ts >= TIMESTAMPTZ '2022-04-01 00:00:00+00' GROUP BY merchant_id
), disabled AS (
  SELECT DISTINCT merchant_id FROM merchants
  WHERE snap_date >= DATE '2023-07-31' AND contains(payment_attr, 'enablePayment=0')
), gs AS (
  SELECT g.*, CASE WHEN d.merchant_id IS NOT NULL THEN 'Merchant Terminated' ELSE 'Merchant Active' END AS status
  FROM gpv g LEFT JOIN disabled d USING (merchant_id)
),
lcb AS (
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
),
dt AS (
  SELECT merchant_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS decline_amount, count(*) AS decline_count
  FROM cur1 WHERE party_type = 'MERCHANT' AND action IN ('A', 'S') AND processor_status IS NOT NULL AND processor_status <> 'Successful' AND ts >= TIMESTAMPTZ '2022-04-01 00:00:00+00' GROUP BY merchant_id
),
clo AS (
  SELECT g.merchant_id, m.closing_reason, m.closing_details FROM gs g LEFT JOIN (
    SELECT merchant_id, closing_reason, closing_details FROM merchants WHERE snap_date >= DATE '2023-07-31'
    QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY
      coalesce(contains(lower(closing_details), 'fraud'), false) DESC, (closing_details IS NOT NULL) DESC,
      snap_date DESC, closing_reason ASC NULLS LAST, closing_details ASC NULLS LAST) = 1
  ) m USING (merchant_id)
),
rr AS (
  SELECT g.merchant_id, g.gpv_amount, g.gpv_count,
    CAST(coalesce(c.cb_amount, 0) AS DECIMAL(28,2)) AS cb_amount, coalesce(c.cb_count, 0) AS cb_count,
    CAST(coalesce(l.loss_amount, 0) AS DECIMAL(28,2)) AS loss_amount, coalesce(l.loss_count, 0) AS loss_count,
    coalesce(d.decline_count, 0) AS decline_count,
    CASE WHEN g.gpv_amount = 0 THEN NULL ELSE CAST(coalesce(c.cb_amount, 0) AS DOUBLE) / CAST(g.gpv_amount AS DOUBLE) END AS cb_rate,
    CASE WHEN g.gpv_amount = 0 THEN NULL ELSE CAST(coalesce(l.loss_amount, 0) AS DOUBLE) / CAST(g.gpv_amount AS DOUBLE) END AS loss_rate,
    CAST(coalesce(d.decline_count, 0) AS DOUBLE) / (coalesce(d.decline_count, 0) + g.gpv_count) AS decline_rate,
    CASE WHEN coalesce(c.cb_count, 0) = 0 THEN 0.0 ELSE CAST(coalesce(l.loss_count, 0) AS DOUBLE) / c.cb_count END AS debit_failure_rate,
    g.status = 'Merchant Terminated' AS terminated,
    coalesce(o.closing_reason = 'CHURNED', false) AS churned,
    coalesce(o.closing_reason = 'TERMINATED' AND o.closing_details = 'Prohibited', false) AS prohibited,
    coalesce(contains(lower(o.closing_details), 'fraud'), false) AS fraud_closure
  FROM gs g LEFT JOIN cbt c USING (merchant_id) LEFT JOIN lt l USING (merchant_id)
    LEFT JOIN dt d USING (merchant_id) LEFT JOIN clo o USING (merchant_id)
),
lab AS (
  SELECT *, CASE
    WHEN terminated AND NOT hi AND NOT loss AND NOT churned AND NOT prohibited AND coalesce(decline_rate > 0.5, false)
      AND decline_count + gpv_count > 20 THEN 'botattack'
    WHEN terminated AND fraud_closure THEN 'FRAUD'
    WHEN NOT terminated AND NOT hi AND loss THEN 'High_risk_4'
    WHEN NOT terminated AND hi AND NOT loss THEN 'High_risk_2'
    WHEN NOT terminated AND hi AND loss THEN 'High_risk_1'
    WHEN terminated AND NOT hi AND loss THEN 'Fraud_2'
    WHEN terminated AND hi AND NOT loss THEN 'High_risk_0'
    WHEN terminated AND hi AND loss THEN 'Fraud_1'
    ELSE 'not_fraud' END AS label
  FROM (SELECT *, coalesce(cb_rate > 0.1 OR (cb_amount > 0 AND gpv_amount = 0), false) AS hi, loss_amount > 0 AS loss FROM rr)
)
SELECT label, count(*) AS merchants, count(*) / sum(count(*)) OVER () AS share FROM lab GROUP BY label
