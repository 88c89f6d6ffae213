-- Newest version of each recent CHARGEBACKS chargeback, positive dollars.
WITH x AS (SELECT 1), lcb AS (
  SELECT merchant_id, chargeback_id, ts, CAST(-amount_minor AS DECIMAL(20,0)) / 100 AS amount FROM chargebacks
  WHERE snap_date >= DATE '2023-07-31' AND charge_type = 'CHARGEBACKS' AND ts >= TIMESTAMPTZ '2022-12-14 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY chargeback_id ORDER BY updated_ts DESC NULLS LAST, amount_minor ASC) = 1
)
SELECT merchant_id, chargeback_id, ts, CAST(amount AS DECIMAL(18,2)) AS amount FROM lcb
