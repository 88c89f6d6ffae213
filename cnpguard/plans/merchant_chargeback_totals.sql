-- Label chargebacks per merchant at their newest version.
WITH lcb AS (
  SELECT * FROM chargebacks
  WHERE charge_type = 'CHARGEBACKS' AND ts >= TIMESTAMPTZ '2022-04-01 00:00:00+00'
    AND original_txn_ts >= TIMESTAMPTZ '2022-04-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY chargeback_id ORDER BY updated_ts DESC NULLS LAST, amount_minor ASC) = 1
), cbt AS (
  SELECT merchant_id, CAST(sum(CAST(-amount_minor AS DECIMAL(20,0)) / 100) AS DECIMAL(28,2)) AS cb_amount,
    count(DISTINCT chargeback_id) AS cb_count
  FROM lcb GROUP BY merchant_id
)
SELECT * FROM cbt
