-- Ordinal codes of the email, IP and domain signals.
WITH cav AS (
  SELECT application_id, max(email_age) AS email_age, max(business_score) AS business_score, max(identity_score) AS identity_score, max(link_score) AS link_score, max(name_similarity) AS name_similarity, max(completion_seconds) AS completion_seconds, max(distraction) AS distraction, max(hesitation) AS hesitation, max(email_advice) AS email_advice, max(ip_risk) AS ip_risk, max(ip_reputation) AS ip_reputation, max(business_type) AS business_type, max(phone_type) AS phone_type, max(phone_status) AS phone_status, max(phone_risk) AS phone_risk, max(identity_result) AS identity_result, max(behavior_threat) AS behavior_threat, max(domain_exists) AS domain_exists, max(ip_anonymous) AS ip_anonymous, max(representative_codes) AS representative_codes, max(business_codes) AS business_codes, max(ip_threat) AS ip_threat, max(anonymiser) AS anonymiser, max(proxy) AS proxy, max(device) AS device, max(region) AS region
  FROM application_vars WHERE snap_date = (SELECT max(snap_date) FROM application_vars)
  GROUP BY application_id
)
SELECT application_id,
  CAST(CASE WHEN coalesce(domain_exists, 'unknown') = 'Yes' THEN 2 WHEN coalesce(domain_exists, 'unknown') = 'unknown' THEN 1 WHEN coalesce(domain_exists, 'unknown') = 'NotSure' THEN 1 WHEN coalesce(domain_exists, 'unknown') = 'GeneralError' THEN 1 WHEN coalesce(domain_exists, 'unknown') = 'No' THEN 0 ELSE 1 END AS INTEGER) AS domain_exists_code,
  CAST(CASE WHEN coalesce(ip_anonymous, 'unknown') = 'No' THEN 2 WHEN coalesce(ip_anonymous, 'unknown') = 'False' THEN 2 WHEN coalesce(ip_anonymous, 'unknown') = 'unknown' THEN 1 WHEN coalesce(ip_anonymous, 'unknown') = '' THEN 1 WHEN coalesce(ip_anonymous, 'unknown') = 'Yes' THEN 0 ELSE 1 END AS INTEGER) AS ip_anonymous_code,
  CAST(CASE WHEN coalesce(ip_reputation, 'unknown') = 'Good' THEN 2 WHEN coalesce(ip_reputation, 'unknown') = 'unknown' THEN 1 WHEN coalesce(ip_reputation, 'unknown') = '' THEN 1 WHEN coalesce(ip_reputation, 'unknown') = 'VeryHighRisk' THEN 0 ELSE 1 END AS INTEGER) AS ip_reputation_code,
  CAST(CASE WHEN coalesce(ip_risk, 'unknown') = 'VeryLow' THEN 4 WHEN coalesce(ip_risk, 'unknown') = 'Moderate' THEN 3 WHEN coalesce(ip_risk, 'unknown') = 'Review' THEN 2 WHEN coalesce(ip_risk, 'unknown') = 'unknown' THEN 2 WHEN coalesce(ip_risk, 'unknown') = '' THEN 2 WHEN coalesce(ip_risk, 'unknown') = 'High' THEN 1 WHEN coalesce(ip_risk, 'unknown') = 'VeryHigh' THEN 0 ELSE 2 END AS INTEGER) AS ip_risk_code,
  CAST(CASE WHEN coalesce(email_advice, 'unknown') = 'LowerFraudRisk' THEN 4 WHEN coalesce(email_advice, 'unknown') = 'ModerateFraudRisk' THEN 3 WHEN coalesce(email_advice, 'unknown') = 'DataEntryReview' THEN 2 WHEN coalesce(email_advice, 'unknown') = 'unknown' THEN 1 WHEN coalesce(email_advice, 'unknown') = '' THEN 1 WHEN coalesce(email_advice, 'unknown') = 'FraudReview' THEN 0 ELSE 1 END AS INTEGER) AS email_advice_code,
  CAST(CASE WHEN coalesce(coalesce(nullif(string_split(nullif(regexp_replace(ip_threat, '[\[\]" ]', '', 'g'), ''), ',')[1], 'null'), 'unknown'), 'unknown') = 'low' THEN 3 WHEN coalesce(coalesce(nullif(string_split(nullif(regexp_replace(ip_threat, '[\[\]" ]', '', 'g'), ''), ',')[1], 'null'), 'unknown'), 'unknown') = 'unknown' THEN 2 WHEN coalesce(coalesce(nullif(string_split(nullif(regexp_replace(ip_threat, '[\[\]" ]', '', 'g'), ''), ',')[1], 'null'), 'unknown'), 'unknown') = 'medium' THEN 1 WHEN coalesce(coalesce(nullif(string_split(nullif(regexp_replace(ip_threat, '[\[\]" ]', '', 'g'), ''), ',')[1], 'null'), 'unknown'), 'unknown') = 'high' THEN 0 ELSE 2 END AS INTEGER) AS ip_threat_1_code
FROM cav
