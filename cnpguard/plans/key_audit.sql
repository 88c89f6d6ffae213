-- Rows against distinct and null keys per source table.
SELECT 'payments' AS table_name, 'txn_id' AS key_column, count(*) AS rows, count(DISTINCT txn_id) AS distinct_keys, count(*) FILTER (WHERE txn_id IS NULL) AS null_keys, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS dup_rows FROM payments
UNION ALL
SELECT 'tenders' AS table_name, 'txn_id' AS key_column, count(*) AS rows, count(DISTINCT txn_id) AS distinct_keys, count(*) FILTER (WHERE txn_id IS NULL) AS null_keys, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tenders)) AS dup_rows FROM tenders
UNION ALL
SELECT 'accounts' AS table_name, 'account_id' AS key_column, count(*) AS rows, count(DISTINCT account_id) AS distinct_keys, count(*) FILTER (WHERE account_id IS NULL) AS null_keys, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts)) AS dup_rows FROM accounts
UNION ALL
SELECT 'payouts' AS table_name, 'payout_id' AS key_column, count(*) AS rows, count(DISTINCT payout_id) AS distinct_keys, count(*) FILTER (WHERE payout_id IS NULL) AS null_keys, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payouts)) AS dup_rows FROM payouts
UNION ALL
SELECT 'chargebacks' AS table_name, 'chargeback_id' AS key_column, count(*) AS rows, count(DISTINCT chargeback_id) AS distinct_keys, count(*) FILTER (WHERE chargeback_id IS NULL) AS null_keys, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chargebacks)) AS dup_rows FROM chargebacks
UNION ALL
SELECT 'ledger' AS table_name, 'ref_id' AS key_column, count(*) AS rows, count(DISTINCT ref_id) AS distinct_keys, count(*) FILTER (WHERE ref_id IS NULL) AS null_keys, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ledger)) AS dup_rows FROM ledger
UNION ALL
SELECT 'merchants' AS table_name, 'merchant_id' AS key_column, count(*) AS rows, count(DISTINCT merchant_id) AS distinct_keys, count(*) FILTER (WHERE merchant_id IS NULL) AS null_keys, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM merchants)) AS dup_rows FROM merchants
UNION ALL
SELECT 'bank_accounts' AS table_name, 'account_id' AS key_column, count(*) AS rows, count(DISTINCT account_id) AS distinct_keys, count(*) FILTER (WHERE account_id IS NULL) AS null_keys, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_accounts)) AS dup_rows FROM bank_accounts
UNION ALL
SELECT 'application_cases' AS table_name, 'case_id' AS key_column, count(*) AS rows, count(DISTINCT case_id) AS distinct_keys, count(*) FILTER (WHERE case_id IS NULL) AS null_keys, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM application_cases)) AS dup_rows FROM application_cases
UNION ALL
SELECT 'applications' AS table_name, 'prefixed_id' AS key_column, count(*) AS rows, count(DISTINCT prefixed_id) AS distinct_keys, count(*) FILTER (WHERE prefixed_id IS NULL) AS null_keys, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM applications)) AS dup_rows FROM applications
UNION ALL
SELECT 'application_vars' AS table_name, 'application_id' AS key_column, count(*) AS rows, count(DISTINCT application_id) AS distinct_keys, count(*) FILTER (WHERE application_id IS NULL) AS null_keys, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM application_vars)) AS dup_rows FROM application_vars
UNION ALL
SELECT 'shoppers' AS table_name, 'shopper_id' AS key_column, count(*) AS rows, count(DISTINCT shopper_id) AS distinct_keys, count(*) FILTER (WHERE shopper_id IS NULL) AS null_keys, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shoppers)) AS dup_rows FROM shoppers
