-- One profile row per shopper with ownership flags and encoded categories.
WITH s AS (
  SELECT * FROM shoppers
  QUALIFY row_number() OVER (PARTITION BY shopper_id ORDER BY acquired_date DESC NULLS LAST, total_spend DESC NULLS LAST, status ASC NULLS LAST) = 1
)
SELECT shopper_id,
  CAST(coalesce(contains(products_owned, 'Domain'), false) AS INTEGER) AS domain_flag,
  CAST(coalesce(contains(products_owned, 'SSL'), false) AS INTEGER) AS ssl_flag,
  CAST(coalesce(contains(products_owned, 'Hosting'), false) AS INTEGER) AS hosting_flag,
  CAST(coalesce(contains(products_owned, 'Email'), false) AS INTEGER) AS email_flag,
  CAST(coalesce(contains(products_owned, 'MS'), false) AS INTEGER) AS ms_flag,
  CAST(coalesce(contains(products_owned, 'Website'), false) AS INTEGER) AS website_flag,
  CAST(coalesce(contains(products_owned, 'DNS'), false) AS INTEGER) AS dns_flag,
  CAST(2023 - year(acquired_date) AS INTEGER) AS tenure_years,
  CAST(CASE status WHEN 'Active' THEN 4 WHEN 'Registered User' THEN 3 WHEN 'Lapsed Registered User' THEN 2 WHEN 'Churned' THEN 1 ELSE 0 END AS INTEGER) AS status_code,
  CAST(CASE WHEN region = 'United States' THEN 2 WHEN region IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS region_code,
  CAST(CASE domestic WHEN 'Domestic' THEN 2 WHEN 'International' THEN 1 ELSE 0 END AS INTEGER) AS domestic_code,
  CAST(CASE WHEN fraud_flag IS NULL THEN 1 WHEN fraud_flag THEN 0 ELSE 2 END AS INTEGER) AS fraud_flag_code,
  total_spend
FROM s
