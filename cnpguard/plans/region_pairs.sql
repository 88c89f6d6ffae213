-- Region pairs per application and whether each item is domestic.
WITH cav AS (
  SELECT application_id, max(email_age) AS email_age, max(business_score) AS business_score, max(identity_score) AS identity_score, max(link_score) AS link_score, max(name_similarity) AS name_similarity, max(completion_seconds) AS completion_seconds, max(distraction) AS distraction, max(hesitation) AS hesitation, max(email_advice) AS email_advice, max(ip_risk) AS ip_risk, max(ip_reputation) AS ip_reputation, max(business_type) AS business_type, max(phone_type) AS phone_type, max(phone_status) AS phone_status, max(phone_risk) AS phone_risk, max(identity_result) AS identity_result, max(behavior_threat) AS behavior_threat, max(domain_exists) AS domain_exists, max(ip_anonymous) AS ip_anonymous, max(representative_codes) AS representative_codes, max(business_codes) AS business_codes, max(ip_threat) AS ip_threat, max(anonymiser) AS anonymiser, max(proxy) AS proxy, max(device) AS device, max(region) AS region
  FROM application_vars WHERE snap_date = (SELECT max(snap_date) FROM application_vars)
  GROUP BY application_id
)
SELECT application_id, coalesce(nullif(string_split(nullif(regexp_replace(region, '[\[\]" ]', '', 'g'), ''), ',')[1], 'null'), 'unknown') AS region_1, coalesce(nullif(string_split(nullif(regexp_replace(region, '[\[\]" ]', '', 'g'), ''), ',')[2], 'null'), coalesce(nullif(string_split(nullif(regexp_replace(region, '[\[\]" ]', '', 'g'), ''), ',')[1], 'null'), 'unknown')) AS region_2, CASE WHEN coalesce(nullif(string_split(nullif(regexp_replace(region, '[\[\]" ]', '', 'g'), ''), ',')[1], 'null'), 'unknown') = 'unknown' AND coalesce(nullif(string_split(nullif(regexp_replace(region, '[\[\]" ]', '', 'g'), ''), ',')[2], 'null'), coalesce(nullif(string_split(nullif(regexp_replace(region, '[\[\]" ]', '', 'g'), ''), ',')[1], 'null'), 'unknown')) = 'unknown' THEN 'unknown' WHEN coalesce(nullif(string_split(nullif(regexp_replace(region, '[\[\]" ]', '', 'g'), ''), ',')[1], 'null'), 'unknown') = coalesce(nullif(string_split(nullif(regexp_replace(region, '[\[\]" ]', '', 'g'), ''), ',')[2], 'null'), coalesce(nullif(string_split(nullif(regexp_replace(region, '[\[\]" ]', '', 'g'), ''), ',')[1], 'null'), 'unknown')) THEN '1' ELSE '0' END AS region_match,
  CASE WHEN coalesce(nullif(string_split(nullif(regexp_replace(region, '[\[\]" ]', '', 'g'), ''), ',')[1], 'null'), 'unknown') = 'unknown' THEN 'unknown' WHEN coalesce(nullif(string_split(nullif(regexp_replace(region, '[\[\]" ]', '', 'g'), ''), ',')[1], 'null'), 'unknown') IN ('AL','AK','AZ','AR','CA','CO','CT','DE','FL','GA','HI','ID','IL','IN','IA','KS','KY','LA','ME','MD','MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM','NY','NC','ND','OH','OK','OR','PA','RI','SC','SD','TN','TX','UT','VT','VA','WA','WV','WI','WY','DC','PR') THEN '1' ELSE '0' END AS domestic_1, CASE WHEN coalesce(nullif(string_split(nullif(regexp_replace(region, '[\[\]" ]', '', 'g'), ''), ',')[2], 'null'), coalesce(nullif(string_split(nullif(regexp_replace(region, '[\[\]" ]', '', 'g'), ''), ',')[1], 'null'), 'unknown')) = 'unknown' THEN 'unknown' WHEN coalesce(nullif(string_split(nullif(regexp_replace(region, '[\[\]" ]', '', 'g'), ''), ',')[2], 'null'), coalesce(nullif(string_split(nullif(regexp_replace(region, '[\[\]" ]', '', 'g'), ''), ',')[1], 'null'), 'unknown')) IN ('AL','AK','AZ','AR','CA','CO','CT','DE','FL','GA','HI','ID','IL','IN','IA','KS','KY','LA','ME','MD','MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM','NY','NC','ND','OH','OK','OR','PA','RI','SC','SD','TN','TX','UT','VT','VA','WA','WV','WI','WY','DC','PR') THEN '1' ELSE '0' END AS domestic_2
FROM cav
