"""Labels of several dates in one pass against one batch run per date without the later records."""

from pyspark.sql import functions as F

from cnpguard.config import DEFAULT
from cnpguard.operators import labels as lab
from cnpguard.operators import merchants as mer
from cnpguard.plans import label_jobs
from cnpguard.plans.context import RunContext
from tests.compare import assert_same_rows, rows_of_spark


def test_one_pass_equals_a_run_per_date(spark, sf001):
    ctx = RunContext(spark, sf001).materialise()
    got = label_jobs.merchant_labels_as_of(spark, sf001).cache()
    for day in label_jobs.MONTH_STARTS[::3]:
        before = ctx.current.where(F.col("ts") < F.lit(day))
        chargebacks = ctx.t.chargebacks.where(F.coalesce("updated_ts", "ts") < F.lit(day))
        ledger = ctx.t.ledger.where(F.col("updated_ts") < F.lit(day))
        volume = mer.merchant_gpv_status(before, ctx.t.merchants.limit(0), DEFAULT)
        losses = lab.merchant_loss_totals(lab.chargeback_debit_status(chargebacks, ledger, ctx.t.payouts, DEFAULT))
        rates = lab.merchant_risk_rates(
            volume, lab.merchant_chargeback_totals(chargebacks, DEFAULT), losses, mer.merchant_decline_totals(before, DEFAULT),
            mer.merchant_closures(ctx.t.merchants.limit(0), volume, DEFAULT))
        expected = rates.withColumn("label", lab.label_rule(DEFAULT.label_rules))
        columns = [c for c in got.columns if c != "as_of"]
        rows = rows_of_spark(got.where(F.col("as_of") == F.lit(day)).select(columns))
        assert rows and any(r[columns.index("loss_count")] for r in rows)
        assert_same_rows(rows, rows_of_spark(expected.select(columns)), str(day))
    got.unpersist()
