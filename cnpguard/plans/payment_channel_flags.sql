-- Service flags and acquisition channel of each spine payment.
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
SELECT s.txn_id,
  CAST(coalesce(contains(p.service_type, 'svc.store.hosted'), false) AS INTEGER) AS store_flag,
  CAST(coalesce(contains(p.service_type, 'svc.cartplugin.payments'), false) AS INTEGER) AS plugin_flag,
  CAST(p.service_type IS NULL OR contains(p.service_type, 'svc.sa') AS INTEGER) AS standalone_flag,
  CAST(coalesce(contains(p.service_type, 'svc.hub.portal') AND p.org_id = '0b7d2f4e-1c3a-4e8b-9a51-6d2e8f0c4a17', false) AS INTEGER) AS invoicing_flag,
  p.org_id,
  CASE WHEN p.org_id = '0b7d2f4e-1c3a-4e8b-9a51-6d2e8f0c4a17' THEN 'Platform_payments'
    WHEN p.org_id IN ('5e91c0d8-7a24-4f6b-8c3e-2b9d1a7f5e60', 'a3c48e1f-9b07-4d52-b6e8-1f0a7c3d9e24') THEN 'Direct'
    WHEN p.org_id IN ('7f20b9c5-3d81-4a6e-9f17-8c5e2a0b6d93', 'c6e1a4d7-2f95-4b38-a0c7-5d9b3e1f8a42') THEN 'Partner_north'
    WHEN p.org_id = 'e4b7c9a0-8d16-4f25-93be-0a6f1d5c7e38' THEN 'Partner_south'
    WHEN p.org_id = '1d8f5b2a-6c43-4e09-b7a1-9e2c4f6d0b85' THEN 'Partner_east'
    ELSE 'Small_Partners' END AS channel,
  CAST(CASE WHEN p.org_id = '0b7d2f4e-1c3a-4e8b-9a51-6d2e8f0c4a17' THEN 5
    WHEN p.org_id IN ('5e91c0d8-7a24-4f6b-8c3e-2b9d1a7f5e60', 'a3c48e1f-9b07-4d52-b6e8-1f0a7c3d9e24') THEN 4
    WHEN p.org_id IN ('7f20b9c5-3d81-4a6e-9f17-8c5e2a0b6d93', 'c6e1a4d7-2f95-4b38-a0c7-5d9b3e1f8a42') THEN 3
    WHEN p.org_id = 'e4b7c9a0-8d16-4f25-93be-0a6f1d5c7e38' THEN 2
    WHEN p.org_id = '1d8f5b2a-6c43-4e09-b7a1-9e2c4f6d0b85' THEN 1 ELSE 0 END AS INTEGER) AS channel_code,
  p.category_code
FROM spine s LEFT JOIN cur1 p USING (txn_id)
