-- Merchants with volume per closing reason (null when none), and their share.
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
clo AS (
  SELECT g.merchant_id, m.closing_reason, m.closing_details FROM gs g LEFT JOIN (
    SELECT merchant_id, closing_reason, closing_details FROM merchants WHERE snap_date >= DATE '2023-07-31'
    QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY
      coalesce(contains(lower(closing_details), 'fraud'), false) DESC, (closing_details IS NOT NULL) DESC,
      snap_date DESC, closing_reason ASC NULLS LAST, closing_details ASC NULLS LAST) = 1
  ) m USING (merchant_id)
)
SELECT closing_reason, count(*) AS merchants, count(*) / sum(count(*)) OVER () AS share
FROM clo GROUP BY closing_reason
