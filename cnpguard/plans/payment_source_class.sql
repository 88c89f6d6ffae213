-- Source class, normalised subtype and subtype code of each spine payment.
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
SELECT * FROM (WITH c AS (
  SELECT s.txn_id, s.merchant_id, p.presence, p.source_package,
    CASE WHEN p.source_package IN ('app.checkout.links', 'links.pay-request') THEN 'Online Paylinks'
      WHEN p.source_package IN ('pos.register.android', 'pos.terminal.core', 'pos.manualentry',
        'partner.tablepos.connect', 'partner.retailhub.pos', 'pos.lodging.desk') THEN 'In person'
      WHEN p.source_package = 'vt.console' THEN 'Virtual Terminal'
      WHEN p.source_package IN ('mobile.app.payments', 'sdk.mobile.ios') THEN 'Mobile'
      WHEN p.source_package = 'app.invoices' THEN 'Invoicing'
      WHEN p.source_package = 'plugin.cartshop.payments' OR contains(p.source_package, 'cartshop') THEN 'Cart Plugin'
      WHEN p.source_package = 'store.online.checkout' THEN 'Online Store'
      WHEN p.source_package = 'btn.paynow' THEN 'PayButton'
      ELSE 'Others' END AS source_class
  FROM spine s LEFT JOIN cur1 p USING (txn_id)
), d AS (
  SELECT *, CASE WHEN source_class = 'Online Paylinks' THEN 'Online Paylinks'
    WHEN presence IN ('Mail Telephone Order', 'Invoicing') THEN 'Virtual Terminal Not Present'
    ELSE presence END AS subtype FROM c
)
SELECT txn_id, merchant_id, source_package, source_class, subtype,
  CAST(CASE WHEN subtype = 'Ecommerce' THEN 2 WHEN subtype = 'Online Paylinks' THEN 1 ELSE 0 END AS INTEGER) AS subtype_code
FROM d
)
