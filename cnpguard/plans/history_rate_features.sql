-- Decline and chargeback rates in percent from range-join history sums.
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
), ok AS (SELECT * FROM cur1 WHERE is_gpv AND party_type = 'MERCHANT'
), declines AS (
  SELECT merchant_id, txn_id, ts, amount FROM cur1 WHERE party_type = 'MERCHANT' AND action IN ('A', 'S') AND processor_status IS NOT NULL AND processor_status <> 'Successful' AND amount > 5
), lcb AS (
  SELECT merchant_id, chargeback_id, ts, CAST(-amount_minor AS DECIMAL(20,0)) / 100 AS amount FROM chargebacks
  WHERE snap_date >= DATE '2023-07-31' AND charge_type = 'CHARGEBACKS' AND ts >= TIMESTAMPTZ '2022-12-14 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY chargeback_id ORDER BY updated_ts DESC NULLS LAST, amount_minor ASC) = 1
), lg AS (
  SELECT s.txn_id, sum(e.amount) AS lifetime_gpv_amount, count(e.txn_id) AS lifetime_gpv_count
  FROM spine s LEFT JOIN ok e ON e.merchant_id = s.merchant_id AND (e.ts < s.ts OR (e.ts = s.ts AND e.txn_id < s.txn_id))
  GROUP BY s.txn_id
), rg AS (
  SELECT s.txn_id,
    coalesce(sum(CASE WHEN e.ts >= s.ts - INTERVAL 24 HOUR THEN e.amount END), 0) AS gpv_amount_1d,
    count(DISTINCT CASE WHEN e.ts >= s.ts - INTERVAL 24 HOUR THEN e.txn_id END) AS gpv_count_1d,
    coalesce(sum(CASE WHEN e.ts >= s.ts - INTERVAL 72 HOUR THEN e.amount END), 0) AS gpv_amount_3d,
    count(DISTINCT CASE WHEN e.ts >= s.ts - INTERVAL 72 HOUR THEN e.txn_id END) AS gpv_count_3d,
    coalesce(sum(CASE WHEN e.ts >= s.ts - INTERVAL 168 HOUR THEN e.amount END), 0) AS gpv_amount_7d,
    count(DISTINCT CASE WHEN e.ts >= s.ts - INTERVAL 168 HOUR THEN e.txn_id END) AS gpv_count_7d,
    coalesce(sum(CASE WHEN e.ts >= s.ts - INTERVAL 336 HOUR THEN e.amount END), 0) AS gpv_amount_14d,
    count(DISTINCT CASE WHEN e.ts >= s.ts - INTERVAL 336 HOUR THEN e.txn_id END) AS gpv_count_14d
  FROM spine s LEFT JOIN (SELECT * FROM ok WHERE presence IS NOT NULL AND presence <> 'Present') e
    ON e.merchant_id = s.merchant_id AND e.ts < s.ts AND e.ts >= s.ts - INTERVAL 336 HOUR
  GROUP BY s.txn_id
), dh AS (
  SELECT s.txn_id, coalesce(sum(e.amount), 0) AS decline_amount_lifetime, count(DISTINCT e.txn_id) AS decline_count_lifetime,
    coalesce(sum(CASE WHEN e.ts >= s.ts - INTERVAL 24 HOUR THEN e.amount END), 0) AS decline_amount_1d,
    count(DISTINCT CASE WHEN e.ts >= s.ts - INTERVAL 24 HOUR THEN e.txn_id END) AS decline_count_1d,
    coalesce(sum(CASE WHEN e.ts >= s.ts - INTERVAL 72 HOUR THEN e.amount END), 0) AS decline_amount_3d,
    count(DISTINCT CASE WHEN e.ts >= s.ts - INTERVAL 72 HOUR THEN e.txn_id END) AS decline_count_3d,
    coalesce(sum(CASE WHEN e.ts >= s.ts - INTERVAL 168 HOUR THEN e.amount END), 0) AS decline_amount_7d,
    count(DISTINCT CASE WHEN e.ts >= s.ts - INTERVAL 168 HOUR THEN e.txn_id END) AS decline_count_7d,
    coalesce(sum(CASE WHEN e.ts >= s.ts - INTERVAL 336 HOUR THEN e.amount END), 0) AS decline_amount_14d,
    count(DISTINCT CASE WHEN e.ts >= s.ts - INTERVAL 336 HOUR THEN e.txn_id END) AS decline_count_14d
  FROM spine s LEFT JOIN declines e ON e.merchant_id = s.merchant_id AND e.ts < s.ts
  GROUP BY s.txn_id
), ch AS (
  SELECT s.txn_id,
    coalesce(sum(CASE WHEN e.ts >= s.ts - INTERVAL 24 HOUR THEN e.amount END), 0) AS cb_amount_1d,
    count(DISTINCT CASE WHEN e.ts >= s.ts - INTERVAL 24 HOUR THEN e.chargeback_id END) AS cb_count_1d,
    coalesce(sum(CASE WHEN e.ts >= s.ts - INTERVAL 72 HOUR THEN e.amount END), 0) AS cb_amount_3d,
    count(DISTINCT CASE WHEN e.ts >= s.ts - INTERVAL 72 HOUR THEN e.chargeback_id END) AS cb_count_3d,
    coalesce(sum(CASE WHEN e.ts >= s.ts - INTERVAL 168 HOUR THEN e.amount END), 0) AS cb_amount_7d,
    count(DISTINCT CASE WHEN e.ts >= s.ts - INTERVAL 168 HOUR THEN e.chargeback_id END) AS cb_count_7d,
    coalesce(sum(CASE WHEN e.ts >= s.ts - INTERVAL 336 HOUR THEN e.amount END), 0) AS cb_amount_14d,
    count(DISTINCT CASE WHEN e.ts >= s.ts - INTERVAL 336 HOUR THEN e.chargeback_id END) AS cb_count_14d
  FROM spine s LEFT JOIN lcb e ON e.merchant_id = s.merchant_id AND e.ts < s.ts AND e.ts >= s.ts - INTERVAL 336 HOUR
  GROUP BY s.txn_id
)
SELECT s.txn_id,
  CASE WHEN coalesce(dh.decline_amount_lifetime, 0) = 0 THEN 0.0 ELSE 100.0 * CAST(coalesce(dh.decline_amount_lifetime, 0) AS DOUBLE) / CAST(coalesce(dh.decline_amount_lifetime, 0) + coalesce(lg.lifetime_gpv_amount, 0) AS DOUBLE) END AS decline_rate_amount_lifetime,
  CASE WHEN coalesce(dh.decline_amount_1d, 0) = 0 THEN 0.0 ELSE 100.0 * CAST(coalesce(dh.decline_amount_1d, 0) AS DOUBLE) / CAST(coalesce(dh.decline_amount_1d, 0) + coalesce(rg.gpv_amount_1d, 0) AS DOUBLE) END AS decline_rate_amount_1d,
  CASE WHEN coalesce(dh.decline_amount_3d, 0) = 0 THEN 0.0 ELSE 100.0 * CAST(coalesce(dh.decline_amount_3d, 0) AS DOUBLE) / CAST(coalesce(dh.decline_amount_3d, 0) + coalesce(rg.gpv_amount_3d, 0) AS DOUBLE) END AS decline_rate_amount_3d,
  CASE WHEN coalesce(dh.decline_amount_7d, 0) = 0 THEN 0.0 ELSE 100.0 * CAST(coalesce(dh.decline_amount_7d, 0) AS DOUBLE) / CAST(coalesce(dh.decline_amount_7d, 0) + coalesce(rg.gpv_amount_7d, 0) AS DOUBLE) END AS decline_rate_amount_7d,
  CASE WHEN coalesce(dh.decline_amount_14d, 0) = 0 THEN 0.0 ELSE 100.0 * CAST(coalesce(dh.decline_amount_14d, 0) AS DOUBLE) / CAST(coalesce(dh.decline_amount_14d, 0) + coalesce(rg.gpv_amount_14d, 0) AS DOUBLE) END AS decline_rate_amount_14d,
  CASE WHEN coalesce(dh.decline_count_lifetime, 0) = 0 THEN 0.0 ELSE 100.0 * CAST(coalesce(dh.decline_count_lifetime, 0) AS DOUBLE) / CAST(coalesce(dh.decline_count_lifetime, 0) + coalesce(lg.lifetime_gpv_count, 0) AS DOUBLE) END AS decline_rate_count_lifetime,
  CASE WHEN coalesce(dh.decline_count_1d, 0) = 0 THEN 0.0 ELSE 100.0 * CAST(coalesce(dh.decline_count_1d, 0) AS DOUBLE) / CAST(coalesce(dh.decline_count_1d, 0) + coalesce(rg.gpv_count_1d, 0) AS DOUBLE) END AS decline_rate_count_1d,
  CASE WHEN coalesce(dh.decline_count_3d, 0) = 0 THEN 0.0 ELSE 100.0 * CAST(coalesce(dh.decline_count_3d, 0) AS DOUBLE) / CAST(coalesce(dh.decline_count_3d, 0) + coalesce(rg.gpv_count_3d, 0) AS DOUBLE) END AS decline_rate_count_3d,
  CASE WHEN coalesce(dh.decline_count_7d, 0) = 0 THEN 0.0 ELSE 100.0 * CAST(coalesce(dh.decline_count_7d, 0) AS DOUBLE) / CAST(coalesce(dh.decline_count_7d, 0) + coalesce(rg.gpv_count_7d, 0) AS DOUBLE) END AS decline_rate_count_7d,
  CASE WHEN coalesce(dh.decline_count_14d, 0) = 0 THEN 0.0 ELSE 100.0 * CAST(coalesce(dh.decline_count_14d, 0) AS DOUBLE) / CAST(coalesce(dh.decline_count_14d, 0) + coalesce(rg.gpv_count_14d, 0) AS DOUBLE) END AS decline_rate_count_14d,
  CASE WHEN coalesce(ch.cb_amount_1d, 0) = 0 THEN 0.0 WHEN coalesce(lg.lifetime_gpv_amount, 0) = 0 THEN NULL ELSE 100.0 * CAST(coalesce(ch.cb_amount_1d, 0) AS DOUBLE) / CAST(coalesce(lg.lifetime_gpv_amount, 0) AS DOUBLE) END AS cb_rate_amount_1d,
  CASE WHEN coalesce(ch.cb_amount_3d, 0) = 0 THEN 0.0 WHEN coalesce(lg.lifetime_gpv_amount, 0) = 0 THEN NULL ELSE 100.0 * CAST(coalesce(ch.cb_amount_3d, 0) AS DOUBLE) / CAST(coalesce(lg.lifetime_gpv_amount, 0) AS DOUBLE) END AS cb_rate_amount_3d,
  CASE WHEN coalesce(ch.cb_amount_7d, 0) = 0 THEN 0.0 WHEN coalesce(lg.lifetime_gpv_amount, 0) = 0 THEN NULL ELSE 100.0 * CAST(coalesce(ch.cb_amount_7d, 0) AS DOUBLE) / CAST(coalesce(lg.lifetime_gpv_amount, 0) AS DOUBLE) END AS cb_rate_amount_7d,
  CASE WHEN coalesce(ch.cb_amount_14d, 0) = 0 THEN 0.0 WHEN coalesce(lg.lifetime_gpv_amount, 0) = 0 THEN NULL ELSE 100.0 * CAST(coalesce(ch.cb_amount_14d, 0) AS DOUBLE) / CAST(coalesce(lg.lifetime_gpv_amount, 0) AS DOUBLE) END AS cb_rate_amount_14d,
  CASE WHEN coalesce(ch.cb_count_1d, 0) = 0 THEN 0.0 WHEN coalesce(lg.lifetime_gpv_count, 0) = 0 THEN NULL ELSE 100.0 * CAST(coalesce(ch.cb_count_1d, 0) AS DOUBLE) / CAST(coalesce(lg.lifetime_gpv_count, 0) AS DOUBLE) END AS cb_rate_count_1d,
  CASE WHEN coalesce(ch.cb_count_3d, 0) = 0 THEN 0.0 WHEN coalesce(lg.lifetime_gpv_count, 0) = 0 THEN NULL ELSE 100.0 * CAST(coalesce(ch.cb_count_3d, 0) AS DOUBLE) / CAST(coalesce(lg.lifetime_gpv_count, 0) AS DOUBLE) END AS cb_rate_count_3d,
  CASE WHEN coalesce(ch.cb_count_7d, 0) = 0 THEN 0.0 WHEN coalesce(lg.lifetime_gpv_count, 0) = 0 THEN NULL ELSE 100.0 * CAST(coalesce(ch.cb_count_7d, 0) AS DOUBLE) / CAST(coalesce(lg.lifetime_gpv_count, 0) AS DOUBLE) END AS cb_rate_count_7d,
  CASE WHEN coalesce(ch.cb_count_14d, 0) = 0 THEN 0.0 WHEN coalesce(lg.lifetime_gpv_count, 0) = 0 THEN NULL ELSE 100.0 * CAST(coalesce(ch.cb_count_14d, 0) AS DOUBLE) / CAST(coalesce(lg.lifetime_gpv_count, 0) AS DOUBLE) END AS cb_rate_count_14d
FROM spine s JOIN lg USING (txn_id) JOIN rg USING (txn_id) JOIN dh USING (txn_id) JOIN ch USING (txn_id)
