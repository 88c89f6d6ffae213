"""Jobs over the payment spine: the extracts and the payment-level feature families.

Each job takes a Spark session and the folder holding the source tables and returns
a DataFrame; jobs whose output is a maintained table also write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnpguard.config import DEFAULT, Config
from cnpguard.operators import features as feat
from cnpguard.operators import merchants as mer
from cnpguard.operators.labels import share_of_total
from cnpguard.operators.snapshots import latest_snapshot, recent_snapshots
from cnpguard.plans.context import RunContext


def payment_spine(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """The scored population, written to the warehouse as the spine table."""
    return RunContext(spark, source_dir, cfg).stored_spine()


def lifetime_gpv(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    ctx = RunContext(spark, source_dir, cfg)
    return feat.lifetime_gpv(ctx.current, ctx.spine, cfg)


def merchant_payouts(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return RunContext(spark, source_dir, cfg).payouts


def latest_chargebacks(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return RunContext(spark, source_dir, cfg).history_chargebacks


def declined_payments(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return RunContext(spark, source_dir, cfg).declines


def first_attempt(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return RunContext(spark, source_dir, cfg).first_attempts


def payment_source_class(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return RunContext(spark, source_dir, cfg).source_class


def payment_channel_flags(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    ctx = RunContext(spark, source_dir, cfg)
    return feat.payment_channel_flags(ctx.current, ctx.spine)


def merchant_urls(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    ctx = RunContext(spark, source_dir, cfg)
    return mer.merchant_urls(ctx.t.merchants, ctx.spine, cfg)


def merchant_bank_accounts(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return RunContext(spark, source_dir, cfg).bank_accounts


def rolling_gpv_features(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    ctx = RunContext(spark, source_dir, cfg).materialise()
    return feat.rolling_gpv_features(ctx.current, ctx.spine, cfg)


def payout_history_features(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    ctx = RunContext(spark, source_dir, cfg)
    return feat.payout_history_features(ctx.payouts, ctx.spine, cfg)


def chargeback_history_features(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    ctx = RunContext(spark, source_dir, cfg)
    return feat.chargeback_history_features(ctx.history_chargebacks, ctx.spine, cfg)


def decline_history_features(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    ctx = RunContext(spark, source_dir, cfg)
    return feat.decline_history_features(ctx.declines, ctx.spine, cfg)


def bank_account_history(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    ctx = RunContext(spark, source_dir, cfg)
    return feat.bank_account_history(ctx.bank_accounts, ctx.spine, cfg)


def routing_risk(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return mer.routing_risk(RunContext(spark, source_dir, cfg).bank_accounts)


def bank_risk_at_payment(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Bank account risk as it stood at each spine payment, without accounts added later."""
    ctx = RunContext(spark, source_dir, cfg)
    return mer.bank_risk_at_payment(ctx.bank_accounts, ctx.spine, cfg)


def routing_risk_distribution(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Merchants with a bank account per routing watch-list code, with their share."""
    codes = mer.routing_risk(RunContext(spark, source_dir, cfg).bank_accounts)
    counts = codes.groupBy("routing_risk").agg(F.count(F.lit(1)).alias("merchants"))
    return share_of_total(counts, "merchants", "share")


def elapsed_day_features(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    ctx = RunContext(spark, source_dir, cfg)
    return feat.elapsed_day_features(ctx.current, ctx.spine, ctx.first_attempts)


def payment_attributes(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Subtype, channel, service flags and elapsed days of each spine payment, as the model table has them."""
    ctx = RunContext(spark, source_dir, cfg)
    return feat.payment_attributes(ctx.current, ctx.spine, ctx.first_attempts)


def history_rate_features(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Rates from the GPV, decline and chargeback histories, computed in one timeline pass."""
    ctx = RunContext(spark, source_dir, cfg).materialise()
    hist = feat.all_history_features(
        ctx.current, ctx.spine, ctx.declines, ctx.history_chargebacks, None, None, cfg
    )
    return feat.history_rate_features(hist, cfg)


def recent_payment_rows(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Payment rows of the recent snapshots, before any de-duplication."""
    payments = RunContext(spark, source_dir, cfg).t.payments
    return recent_snapshots(payments, cfg.snapshot_floor).select("merchant_id", "txn_id", "ts", "amount", "snap_date")


def latest_tender_snapshot(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Tender rows at the newest snapshot of their own region."""
    return latest_snapshot(RunContext(spark, source_dir, cfg).t.tenders, scope=["region"])


def dedupe_merchant_rows(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    merchants = RunContext(spark, source_dir, cfg).t.merchants
    return (
        recent_snapshots(merchants, cfg.snapshot_floor)
        .select("merchant_id", "url", "payment_attr", "closing_reason", "closing_details")
        .distinct()
    )


def subtype_distribution(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Spine payments per normalised subtype, with their share."""
    classes = RunContext(spark, source_dir, cfg).source_class
    counts = classes.groupBy("subtype").agg(F.count(F.lit(1)).alias("payments"))
    return share_of_total(counts, "payments", "share")
