-- Ordinal codes of the phone, identity and behaviour signals.
WITH cav AS (
  SELECT application_id, max(email_age) AS email_age, max(business_score) AS business_score, max(identity_score) AS identity_score, max(link_score) AS link_score, max(name_similarity) AS name_similarity, max(completion_seconds) AS completion_seconds, max(distraction) AS distraction, max(hesitation) AS hesitation, max(email_advice) AS email_advice, max(ip_risk) AS ip_risk, max(ip_reputation) AS ip_reputation, max(business_type) AS business_type, max(phone_type) AS phone_type, max(phone_status) AS phone_status, max(phone_risk) AS phone_risk, max(identity_result) AS identity_result, max(behavior_threat) AS behavior_threat, max(domain_exists) AS domain_exists, max(ip_anonymous) AS ip_anonymous, max(representative_codes) AS representative_codes, max(business_codes) AS business_codes, max(ip_threat) AS ip_threat, max(anonymiser) AS anonymiser, max(proxy) AS proxy, max(device) AS device, max(region) AS region
  FROM application_vars WHERE snap_date = (SELECT max(snap_date) FROM application_vars)
  GROUP BY application_id
)
SELECT application_id,
  CAST(CASE WHEN coalesce(phone_status, 'unknown') = 'ACTIVE' THEN 3 WHEN coalesce(phone_status, 'unknown') = 'unknown' THEN 2 WHEN coalesce(phone_status, 'unknown') = 'NOT AVAILABLE' THEN 1 WHEN coalesce(phone_status, 'unknown') = 'INACTIVE' THEN 0 ELSE 2 END AS INTEGER) AS phone_status_code,
  CAST(CASE WHEN coalesce(phone_type, 'unknown') = 'POSSIBLE WIRELESS' THEN 5 WHEN coalesce(phone_type, 'unknown') = 'LANDLINE' THEN 4 WHEN coalesce(phone_type, 'unknown') = 'CABLE' THEN 3 WHEN coalesce(phone_type, 'unknown') = 'POSSIBLE VOIP' THEN 2 WHEN coalesce(phone_type, 'unknown') = 'PAGER' THEN 1 WHEN coalesce(phone_type, 'unknown') = 'OTHER/UNKNOWN' THEN 1 WHEN coalesce(phone_type, 'unknown') = 'unknown' THEN 0 ELSE 0 END AS INTEGER) AS phone_type_code,
  CAST(CASE WHEN coalesce(phone_risk, 'unknown') = 'PASS' THEN 3 WHEN coalesce(phone_risk, 'unknown') = 'unknown' THEN 2 WHEN coalesce(phone_risk, 'unknown') = 'WARN' THEN 1 WHEN coalesce(phone_risk, 'unknown') = 'FAIL' THEN 0 ELSE 2 END AS INTEGER) AS phone_risk_code,
  CAST(CASE WHEN coalesce(identity_result, 'unknown') = 'approved' THEN 4 WHEN coalesce(identity_result, 'unknown') = 'completed' THEN 3 WHEN coalesce(identity_result, 'unknown') = 'unknown' THEN 2 WHEN coalesce(identity_result, 'unknown') = 'needs_review' THEN 1 WHEN coalesce(identity_result, 'unknown') = 'declined' THEN 0 WHEN coalesce(identity_result, 'unknown') = 'failed' THEN 0 ELSE 2 END AS INTEGER) AS identity_result_code,
  CAST(CASE WHEN coalesce(behavior_threat, 'unknown') = 'low' THEN 3 WHEN coalesce(behavior_threat, 'unknown') = 'medium' THEN 2 WHEN coalesce(behavior_threat, 'unknown') = 'unknown' THEN 1 WHEN coalesce(behavior_threat, 'unknown') = 'high' THEN 0 ELSE 1 END AS INTEGER) AS behavior_threat_code,
  CAST(identity_result IS NOT NULL AS INTEGER) AS has_identity_result
FROM cav
