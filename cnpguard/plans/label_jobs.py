"""Jobs that turn merchant outcomes into risk labels and the payment-level fraud class."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnpguard import config as C
from cnpguard.config import DEFAULT, Config
from cnpguard.operators import audit
from cnpguard.operators import labels as lab
from cnpguard.operators import merchants as mer
from cnpguard.operators import onboarding as onb
from cnpguard.operators.graph import connected_components
from cnpguard.plans.context import RunContext
from cnpguard.sources.tables import write_and_reload

MONTH_STARTS = tuple(dt.date(2023, month, 1) for month in range(2, 9))


def merchant_gpv_status(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return RunContext(spark, source_dir, cfg).gpv_status


def payments_disabled_merchants(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return mer.payments_disabled_merchants(RunContext(spark, source_dir, cfg).t.merchants, cfg)


def merchant_chargeback_totals(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return RunContext(spark, source_dir, cfg).cb_totals


def approx_chargeback_totals(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Chargeback amount and count per merchant for monitoring.

    The amount needs each chargeback's newest row, so the rows are already distinct and
    counting them is free; a sketch would cost more and could miss on small merchants.
    """
    totals = RunContext(spark, source_dir, cfg).cb_totals
    return totals.select("merchant_id", "cb_amount", F.col("cb_count").cast("long").alias("cb_count_approx"))


def chargeback_debit_status(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return RunContext(spark, source_dir, cfg).debit_status


def merchant_loss_totals(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return RunContext(spark, source_dir, cfg).loss_totals


def merchant_decline_totals(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return RunContext(spark, source_dir, cfg).decline_totals


def merchant_closures(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return RunContext(spark, source_dir, cfg).closures


def closure_reason_distribution(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Merchants with volume per closing reason (null when none), with their share."""
    closures = RunContext(spark, source_dir, cfg).closures
    counts = closures.groupBy("closing_reason").agg(F.count(F.lit(1)).alias("merchants"))
    return lab.share_of_total(counts, "merchants", "share")


def merchant_risk_rates(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return RunContext(spark, source_dir, cfg).risk_rates


def merchant_labels(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Label every merchant with volume and write the merchant label table."""
    labels = RunContext(spark, source_dir, cfg).labels
    return write_and_reload(labels, "merchant_labels")


def merchant_labels_as_of(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT,
                          dates: Sequence[dt.date] = MONTH_STARTS) -> DataFrame:
    """Risk rates and label of every merchant as known on each date, for training without hindsight."""
    ctx = RunContext(spark, source_dir, cfg)
    return lab.merchant_labels_as_of(ctx.current, ctx.t.chargebacks, ctx.t.ledger, ctx.t.payouts, dates, cfg)


def payment_targets(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Label and fraud class of every spine payment, written as the labelled payment table."""
    targets = RunContext(spark, source_dir, cfg).targets
    return write_and_reload(targets, "payment_targets")


def portfolio_loss_rate(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return lab.portfolio_loss_rate(RunContext(spark, source_dir, cfg).risk_rates)


def label_distribution(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return lab.label_distribution(RunContext(spark, source_dir, cfg).labels)


def model_population(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Labelled spine payments made through pay links or the virtual terminal."""
    return RunContext(spark, source_dir, cfg).model_population


def value_distribution(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Values of the label inputs that reviewers look at, one named report each.

    They are the first proxy and anonymiser signals of all applications, the status of
    merchants whose closing note mentions fraud, and the labels of merchants closed as
    prohibited, churned or with such a note. ``audit.value_distribution`` gives the same
    report for any other column.
    """
    ctx = RunContext(spark, source_dir, cfg)
    heads = onb.list_heads(onb.collapse_application_vars(ctx.t.application_vars))
    merchants = write_and_reload(
        ctx.risk_rates.select("merchant_id", "prohibited", "churned", "fraud_closure",
                              lab.label_rule(cfg.label_rules).alias("label"))
        .join(ctx.gpv_status.select("merchant_id", "status"), "merchant_id"), "merchant_reviews")
    reports = {
        "proxy": audit.value_distribution(heads, "proxy_1"),
        "anonymiser": audit.value_distribution(heads, "anonymiser_1"),
        "fraud_note_status": audit.value_distribution(merchants, "status", F.col("fraud_closure")),
        "prohibited_labels": audit.value_distribution(merchants, "label", F.col("prohibited")),
        "churned_labels": audit.value_distribution(merchants, "label", F.col("churned")),
        "fraud_note_labels": audit.value_distribution(merchants, "label", F.col("fraud_closure")),
    }
    return reduce(DataFrame.unionByName,
                  [df.select(F.lit(name).alias("report"), "value", "rows", "share") for name, df in reports.items()])


def chargeback_maturity(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """How much of each month's volume was charged back after 30 to 180 days."""
    ctx = RunContext(spark, source_dir, cfg)
    return lab.chargeback_maturity(ctx.current, ctx.t.chargebacks, cfg)


def linked_merchants(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Groups of merchants that share bank accounts or shopper accounts, with their disabled members."""
    ctx = RunContext(spark, source_dir, cfg)
    banks = ctx.bank_accounts.where(~F.col("fingerprint").isin(*C.PLACEHOLDER_IDS))
    decided = onb.decided_applications(ctx.t.application_cases, ctx.t.applications)
    shoppers = decided.where(F.length("shopper_id") > 3)
    links = mer.shared_key_links(banks, "merchant_id", "fingerprint").unionByName(
        mer.shared_key_links(shoppers, "application_id", "shopper_id"))
    groups = connected_components(links, "merchant_groups")
    return mer.merchant_groups(groups, mer.payments_disabled_merchants(ctx.t.merchants, cfg))
