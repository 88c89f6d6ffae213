-- Case-sensitive flags for every representative (R01..R63) and business (B01..B29) risk code,
-- searched in the list text with brackets, quotes and spaces removed; null text gives 0.
WITH cav AS (
  SELECT application_id, max(email_age) AS email_age, max(business_score) AS business_score, max(identity_score) AS identity_score, max(link_score) AS link_score, max(name_similarity) AS name_similarity, max(completion_seconds) AS completion_seconds, max(distraction) AS distraction, max(hesitation) AS hesitation, max(email_advice) AS email_advice, max(ip_risk) AS ip_risk, max(ip_reputation) AS ip_reputation, max(business_type) AS business_type, max(phone_type) AS phone_type, max(phone_status) AS phone_status, max(phone_risk) AS phone_risk, max(identity_result) AS identity_result, max(behavior_threat) AS behavior_threat, max(domain_exists) AS domain_exists, max(ip_anonymous) AS ip_anonymous, max(representative_codes) AS representative_codes, max(business_codes) AS business_codes, max(ip_threat) AS ip_threat, max(anonymiser) AS anonymiser, max(proxy) AS proxy, max(device) AS device, max(region) AS region
  FROM application_vars WHERE snap_date = (SELECT max(snap_date) FROM application_vars)
  GROUP BY application_id
)
SELECT application_id,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R01'), false)::INTEGER AS rep_code_r01,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R02'), false)::INTEGER AS rep_code_r02,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R03'), false)::INTEGER AS rep_code_r03,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R04'), false)::INTEGER AS rep_code_r04,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R05'), false)::INTEGER AS rep_code_r05,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R06'), false)::INTEGER AS rep_code_r06,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R07'), false)::INTEGER AS rep_code_r07,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R08'), false)::INTEGER AS rep_code_r08,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R09'), false)::INTEGER AS rep_code_r09,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R10'), false)::INTEGER AS rep_code_r10,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R11'), false)::INTEGER AS rep_code_r11,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R12'), false)::INTEGER AS rep_code_r12,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R13'), false)::INTEGER AS rep_code_r13,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R14'), false)::INTEGER AS rep_code_r14,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R15'), false)::INTEGER AS rep_code_r15,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R16'), false)::INTEGER AS rep_code_r16,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R17'), false)::INTEGER AS rep_code_r17,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R18'), false)::INTEGER AS rep_code_r18,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R19'), false)::INTEGER AS rep_code_r19,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R20'), false)::INTEGER AS rep_code_r20,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R21'), false)::INTEGER AS rep_code_r21,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R22'), false)::INTEGER AS rep_code_r22,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R23'), false)::INTEGER AS rep_code_r23,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R24'), false)::INTEGER AS rep_code_r24,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R25'), false)::INTEGER AS rep_code_r25,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R26'), false)::INTEGER AS rep_code_r26,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R27'), false)::INTEGER AS rep_code_r27,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R28'), false)::INTEGER AS rep_code_r28,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R29'), false)::INTEGER AS rep_code_r29,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R30'), false)::INTEGER AS rep_code_r30,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R31'), false)::INTEGER AS rep_code_r31,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R32'), false)::INTEGER AS rep_code_r32,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R33'), false)::INTEGER AS rep_code_r33,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R34'), false)::INTEGER AS rep_code_r34,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R35'), false)::INTEGER AS rep_code_r35,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R36'), false)::INTEGER AS rep_code_r36,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R37'), false)::INTEGER AS rep_code_r37,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R38'), false)::INTEGER AS rep_code_r38,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R39'), false)::INTEGER AS rep_code_r39,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R40'), false)::INTEGER AS rep_code_r40,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R41'), false)::INTEGER AS rep_code_r41,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R42'), false)::INTEGER AS rep_code_r42,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R43'), false)::INTEGER AS rep_code_r43,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R44'), false)::INTEGER AS rep_code_r44,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R45'), false)::INTEGER AS rep_code_r45,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R46'), false)::INTEGER AS rep_code_r46,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R47'), false)::INTEGER AS rep_code_r47,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R48'), false)::INTEGER AS rep_code_r48,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R49'), false)::INTEGER AS rep_code_r49,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R50'), false)::INTEGER AS rep_code_r50,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R51'), false)::INTEGER AS rep_code_r51,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R52'), false)::INTEGER AS rep_code_r52,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R53'), false)::INTEGER AS rep_code_r53,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R54'), false)::INTEGER AS rep_code_r54,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R55'), false)::INTEGER AS rep_code_r55,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R56'), false)::INTEGER AS rep_code_r56,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R57'), false)::INTEGER AS rep_code_r57,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R58'), false)::INTEGER AS rep_code_r58,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R59'), false)::INTEGER AS rep_code_r59,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R60'), false)::INTEGER AS rep_code_r60,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R61'), false)::INTEGER AS rep_code_r61,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R62'), false)::INTEGER AS rep_code_r62,
  coalesce(contains(regexp_replace(representative_codes, '[\[\]" ]', '', 'g'), 'R63'), false)::INTEGER AS rep_code_r63,
  coalesce(contains(regexp_replace(business_codes, '[\[\]" ]', '', 'g'), 'B01'), false)::INTEGER AS biz_code_b01,
  coalesce(contains(regexp_replace(business_codes, '[\[\]" ]', '', 'g'), 'B02'), false)::INTEGER AS biz_code_b02,
  coalesce(contains(regexp_replace(business_codes, '[\[\]" ]', '', 'g'), 'B03'), false)::INTEGER AS biz_code_b03,
  coalesce(contains(regexp_replace(business_codes, '[\[\]" ]', '', 'g'), 'B04'), false)::INTEGER AS biz_code_b04,
  coalesce(contains(regexp_replace(business_codes, '[\[\]" ]', '', 'g'), 'B05'), false)::INTEGER AS biz_code_b05,
  coalesce(contains(regexp_replace(business_codes, '[\[\]" ]', '', 'g'), 'B06'), false)::INTEGER AS biz_code_b06,
  coalesce(contains(regexp_replace(business_codes, '[\[\]" ]', '', 'g'), 'B07'), false)::INTEGER AS biz_code_b07,
  coalesce(contains(regexp_replace(business_codes, '[\[\]" ]', '', 'g'), 'B08'), false)::INTEGER AS biz_code_b08,
  coalesce(contains(regexp_replace(business_codes, '[\[\]" ]', '', 'g'), 'B09'), false)::INTEGER AS biz_code_b09,
  coalesce(contains(regexp_replace(business_codes, '[\[\]" ]', '', 'g'), 'B10'), false)::INTEGER AS biz_code_b10,
  coalesce(contains(regexp_replace(business_codes, '[\[\]" ]', '', 'g'), 'B11'), false)::INTEGER AS biz_code_b11,
  coalesce(contains(regexp_replace(business_codes, '[\[\]" ]', '', 'g'), 'B12'), false)::INTEGER AS biz_code_b12,
  coalesce(contains(regexp_replace(business_codes, '[\[\]" ]', '', 'g'), 'B13'), false)::INTEGER AS biz_code_b13,
  coalesce(contains(regexp_replace(business_codes, '[\[\]" ]', '', 'g'), 'B14'), false)::INTEGER AS biz_code_b14,
  coalesce(contains(regexp_replace(business_codes, '[\[\]" ]', '', 'g'), 'B15'), false)::INTEGER AS biz_code_b15,
  coalesce(contains(regexp_replace(business_codes, '[\[\]" ]', '', 'g'), 'B16'), false)::INTEGER AS biz_code_b16,
  coalesce(contains(regexp_replace(business_codes, '[\[\]" ]', '', 'g'), 'B17'), false)::INTEGER AS biz_code_b17,
  coalesce(contains(regexp_replace(business_codes, '[\[\]" ]', '', 'g'), 'B18'), false)::INTEGER AS biz_code_b18,
  coalesce(contains(regexp_replace(business_codes, '[\[\]" ]', '', 'g'), 'B19'), false)::INTEGER AS biz_code_b19,
  coalesce(contains(regexp_replace(business_codes, '[\[\]" ]', '', 'g'), 'B20'), false)::INTEGER AS biz_code_b20,
  coalesce(contains(regexp_replace(business_codes, '[\[\]" ]', '', 'g'), 'B21'), false)::INTEGER AS biz_code_b21,
  coalesce(contains(regexp_replace(business_codes, '[\[\]" ]', '', 'g'), 'B22'), false)::INTEGER AS biz_code_b22,
  coalesce(contains(regexp_replace(business_codes, '[\[\]" ]', '', 'g'), 'B23'), false)::INTEGER AS biz_code_b23,
  coalesce(contains(regexp_replace(business_codes, '[\[\]" ]', '', 'g'), 'B24'), false)::INTEGER AS biz_code_b24,
  coalesce(contains(regexp_replace(business_codes, '[\[\]" ]', '', 'g'), 'B25'), false)::INTEGER AS biz_code_b25,
  coalesce(contains(regexp_replace(business_codes, '[\[\]" ]', '', 'g'), 'B26'), false)::INTEGER AS biz_code_b26,
  coalesce(contains(regexp_replace(business_codes, '[\[\]" ]', '', 'g'), 'B27'), false)::INTEGER AS biz_code_b27,
  coalesce(contains(regexp_replace(business_codes, '[\[\]" ]', '', 'g'), 'B28'), false)::INTEGER AS biz_code_b28,
  coalesce(contains(regexp_replace(business_codes, '[\[\]" ]', '', 'g'), 'B29'), false)::INTEGER AS biz_code_b29
FROM cav
