-- Legal business type filled from the verification score, and its code.
WITH cav AS (
  SELECT application_id, max(email_age) AS email_age, max(business_score) AS business_score, max(identity_score) AS identity_score, max(link_score) AS link_score, max(name_similarity) AS name_similarity, max(completion_seconds) AS completion_seconds, max(distraction) AS distraction, max(hesitation) AS hesitation, max(email_advice) AS email_advice, max(ip_risk) AS ip_risk, max(ip_reputation) AS ip_reputation, max(business_type) AS business_type, max(phone_type) AS phone_type, max(phone_status) AS phone_status, max(phone_risk) AS phone_risk, max(identity_result) AS identity_result, max(behavior_threat) AS behavior_threat, max(domain_exists) AS domain_exists, max(ip_anonymous) AS ip_anonymous, max(representative_codes) AS representative_codes, max(business_codes) AS business_codes, max(ip_threat) AS ip_threat, max(anonymiser) AS anonymiser, max(proxy) AS proxy, max(device) AS device, max(region) AS region
  FROM application_vars WHERE snap_date = (SELECT max(snap_date) FROM application_vars)
  GROUP BY application_id
), f AS (
  SELECT application_id, coalesce(business_type, CASE WHEN business_score > 0 THEN 'corp' ELSE 'sole_prop' END) AS b FROM cav
)
SELECT application_id, b AS business_type_filled,
  CAST(CASE WHEN b IN ('LLC', 'Corp', 'corp', 'Inc') THEN 1 ELSE 0 END AS INTEGER) AS business_type_code
FROM f
