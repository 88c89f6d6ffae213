-- Website, identity-check and shopper-link flags per spine merchant.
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
), cav AS (
  SELECT application_id, max(email_age) AS email_age, max(business_score) AS business_score, max(identity_score) AS identity_score, max(link_score) AS link_score, max(name_similarity) AS name_similarity, max(completion_seconds) AS completion_seconds, max(distraction) AS distraction, max(hesitation) AS hesitation, max(email_advice) AS email_advice, max(ip_risk) AS ip_risk, max(ip_reputation) AS ip_reputation, max(business_type) AS business_type, max(phone_type) AS phone_type, max(phone_status) AS phone_status, max(phone_risk) AS phone_risk, max(identity_result) AS identity_result, max(behavior_threat) AS behavior_threat, max(domain_exists) AS domain_exists, max(ip_anonymous) AS ip_anonymous, max(representative_codes) AS representative_codes, max(business_codes) AS business_codes, max(ip_threat) AS ip_threat, max(anonymiser) AS anonymiser, max(proxy) AS proxy, max(device) AS device, max(region) AS region
  FROM application_vars WHERE snap_date = (SELECT max(snap_date) FROM application_vars)
  GROUP BY application_id
), da AS (
  SELECT c.case_id, c.application_id, c.decision_status, a.shopper_id, a.org_id, a.first_txn_ts
  FROM (SELECT * FROM application_cases WHERE snap_date = (SELECT max(snap_date) FROM application_cases)
        AND decision_status IS NOT NULL AND decision_status <> 'PENDING' AND intent = 'CREATE_BUSINESS' AND level = 'FULL') c
  LEFT JOIN (SELECT substr(prefixed_id, 9) AS application_id, shopper_id, org_id, first_txn_ts, created_ts FROM applications
        WHERE snap_date = (SELECT max(snap_date) FROM applications) AND intent = 'CREATE_BUSINESS') a
  USING (application_id)
  QUALIFY row_number() OVER (PARTITION BY c.case_id ORDER BY a.created_ts DESC NULLS LAST, a.shopper_id ASC NULLS LAST) = 1
), u AS (
  SELECT DISTINCT merchant_id FROM merchants WHERE snap_date >= DATE '2023-07-31' AND url IS NOT NULL
)
SELECT m.merchant_id,
  CAST(m.merchant_id IN (SELECT merchant_id FROM u) AS INTEGER) AS has_url,
  CAST(m.merchant_id IN (SELECT application_id FROM cav WHERE identity_result IS NOT NULL) AS INTEGER) AS has_identity_result,
  CAST(m.merchant_id NOT IN (SELECT application_id FROM da WHERE shopper_id IS NOT NULL AND shopper_id <> '') AS INTEGER) AS shopper_missing
FROM (SELECT DISTINCT merchant_id FROM spine) m
