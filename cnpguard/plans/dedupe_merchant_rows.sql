-- Distinct recent merchant records.
SELECT DISTINCT merchant_id, url, payment_attr, closing_reason, closing_details FROM merchants WHERE snap_date >= DATE '2023-07-31'
