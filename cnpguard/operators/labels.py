"""Merchant outcomes and risk labels, and the payment-level fraud class.

Totals are computed per merchant with map-side partial aggregation, joined once at
merchant grain, turned into rates, and classified by one ``CASE`` chain in which the
first matching rule wins.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cnpguard import config as C
from cnpguard.config import Config, utc
from cnpguard.operators.features import minor_to_major
from cnpguard.operators.merchants import mentions_fraud
from cnpguard.operators.payments import is_declined, is_successful
from cnpguard.operators.snapshots import newest_per_key


def _counts_for_labels(cfg: Config) -> Column:
    start = F.lit(cfg.label_start_ts)
    return (F.col("charge_type") == "CHARGEBACKS") & (F.col("ts") >= start) & (F.col("original_txn_ts") >= start)


def label_chargebacks(chargebacks: DataFrame, cfg: Config) -> DataFrame:
    """Newest version of each 'CHARGEBACKS' chargeback since the label start, any snapshot."""
    return newest_per_key(
        chargebacks.where(_counts_for_labels(cfg)), ["chargeback_id"],
        [F.col("updated_ts").desc_nulls_last(), F.col("amount_minor").asc()]
    )


def merchant_chargeback_totals(chargebacks: DataFrame, cfg: Config) -> DataFrame:
    return (
        label_chargebacks(chargebacks, cfg)
        .groupBy("merchant_id")
        .agg(
            F.sum(minor_to_major(F.col("amount_minor"), -1)).cast("decimal(28,2)").alias("cb_amount"),
            F.count(F.lit(1)).alias("cb_count"),
        )
    )


def chargeback_maturity(current: DataFrame, chargebacks: DataFrame, cfg: Config) -> DataFrame:
    """Per payment month and horizon, the chargebacks that had arrived that many days after their payment.

    A month is ``complete`` at a horizon once its last payment is that old. Both tables are
    reduced to months before they are joined.
    """
    month = F.trunc("ts", "month").cast("date").alias("month")
    volume = current.where(is_successful() & (F.col("ts") >= F.lit(cfg.label_start_ts))).groupBy(month).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("gpv_amount"))
    amount = minor_to_major(F.col("amount_minor"), -1)
    sums = []
    for days in cfg.maturity_days:
        arrived = F.col("ts") < F.col("original_txn_ts") + F.make_dt_interval(days=F.lit(days))
        sums += [F.count_if(arrived).alias(f"count_{days}"), F.sum(F.when(arrived, amount)).alias(f"amount_{days}")]
    charged = label_chargebacks(chargebacks, cfg).groupBy(F.trunc("original_txn_ts", "month").cast("date").alias("month")).agg(*sums)
    horizons = F.array(*[
        F.struct(F.lit(days).alias("horizon_days"), F.coalesce(f"count_{days}", F.lit(0)).cast("long").alias("cb_count"),
                 F.coalesce(f"amount_{days}", F.lit(0)).cast("decimal(28,2)").alias("cb_amount"))
        for days in cfg.maturity_days])
    return volume.join(charged, "month", "left").select("month", "gpv_amount", F.inline(horizons)).select(
        "month", "horizon_days", "gpv_amount", "cb_count", "cb_amount",
        (_rate(F.col("cb_amount"), F.col("gpv_amount")) * 100).alias("cb_rate_pct"),
        (F.date_add(F.add_months("month", 1), F.col("horizon_days")) <= F.lit(cfg.as_of)).alias("complete"))


def debit_attempts(ledger: DataFrame, payouts: DataFrame) -> DataFrame:
    """Chargeback debit attempts not booked on the platform account, with their payout outcome.

    Per debit reference only the attempts with the smallest amount are kept.
    """
    joined = _attempts_with_payouts(ledger, payouts).drop("known")
    lowest = F.min("amount_minor").over(Window.partitionBy("ref_id"))
    return joined.withColumn("_lowest", lowest).where(F.col("amount_minor") == F.col("_lowest")).drop("_lowest")


def _attempts_with_payouts(ledger: DataFrame, payouts: DataFrame) -> DataFrame:
    """Every distinct debit attempt with its payout's newest row; ``known`` is when the ledger first had it."""
    attempts = (
        ledger.where((F.col("ledger_type") == "CHARGEBACK_INIT") & (F.col("account_id") != C.PLATFORM_ACCOUNT))
        .groupBy("ref_id", "parent_id", "payout_id").agg(F.min("updated_ts").alias("known"))
    )
    # Few payouts are debit attempts, so the others are left out before any are ranked.
    newest_payouts = newest_per_key(
        payouts.select("payout_id", "amount_minor", "transfer_status", "snap_date").join(attempts, "payout_id", "left_semi"),
        ["payout_id"],
        [F.col("snap_date").desc()],
    ).drop("snap_date")
    return attempts.join(newest_payouts, "payout_id", "inner")


def _failed() -> Column:
    return F.col("transfer_status").isNotNull() & (F.col("transfer_status") != "SUBMITTED")


def chargeback_debit_status(chargebacks: DataFrame, ledger: DataFrame, payouts: DataFrame, cfg: Config) -> DataFrame:
    """Whether recovering each label chargeback failed: any kept attempt not submitted is a loss."""
    return dated_debit_status(chargebacks, ledger, payouts, cfg).drop("original_txn_ts")


def dated_debit_status(chargebacks: DataFrame, ledger: DataFrame, payouts: DataFrame, cfg: Config) -> DataFrame:
    """``chargeback_debit_status`` with the time of the payment that was charged back."""
    failed = (
        debit_attempts(ledger, payouts)
        .where(_failed())
        .select(F.col("parent_id").alias("chargeback_id"))
        .distinct()
        .withColumn("_loss", F.lit(True))
    )
    cbs = label_chargebacks(chargebacks, cfg)
    return cbs.join(failed, "chargeback_id", "left").select(
        "chargeback_id",
        "merchant_id",
        minor_to_major(F.col("amount_minor"), -1).alias("amount"),
        F.when(F.col("_loss"), F.lit("Loss")).otherwise(F.lit("Not Loss")).alias("debit_status"),
        "original_txn_ts",
    )


def merchant_loss_totals(debit_status: DataFrame) -> DataFrame:
    return (
        debit_status.where(F.col("debit_status") == "Loss")
        .groupBy("merchant_id")
        .agg(F.sum("amount").cast("decimal(28,2)").alias("loss_amount"), F.count(F.lit(1)).alias("loss_count"))
    )


def _rate(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _totals_and_rates() -> list[Column]:
    """Totals of a merchant, 0 where it has none, and the rates between them, null where the denominator is 0."""
    zero = F.lit(0)
    cb_amount = F.coalesce(F.col("cb_amount"), zero.cast("decimal(28,2)"))
    cb_count = F.coalesce(F.col("cb_count"), zero.cast("long"))
    loss_amount = F.coalesce(F.col("loss_amount"), zero.cast("decimal(28,2)"))
    loss_count = F.coalesce(F.col("loss_count"), zero.cast("long"))
    declines = F.coalesce(F.col("decline_count"), zero.cast("long"))
    return [
        F.col("gpv_amount"),
        F.col("gpv_count"),
        cb_amount.alias("cb_amount"),
        cb_count.alias("cb_count"),
        loss_amount.alias("loss_amount"),
        loss_count.alias("loss_count"),
        declines.alias("decline_count"),
        _rate(cb_amount, F.col("gpv_amount")).alias("cb_rate"),
        _rate(loss_amount, F.col("gpv_amount")).alias("loss_rate"),
        _rate(declines, declines + F.col("gpv_count")).alias("decline_rate"),
        F.when(cb_count == 0, F.lit(0.0)).otherwise(_rate(loss_count, cb_count)).alias("debit_failure_rate"),
    ]


def merchant_risk_rates(
    gpv_status: DataFrame,
    cb_totals: DataFrame,
    loss_totals: DataFrame,
    decline_totals: DataFrame,
    closures: DataFrame,
) -> DataFrame:
    """Totals and rates per merchant with volume; missing totals are 0, zero denominators null."""
    df = (
        gpv_status.join(cb_totals, "merchant_id", "left")
        .join(loss_totals, "merchant_id", "left")
        .join(decline_totals.select("merchant_id", "decline_count"), "merchant_id", "left")
        .join(closures, "merchant_id", "left")
    )
    return df.select(
        "merchant_id",
        *_totals_and_rates(),
        (F.col("status") == "Merchant Terminated").alias("terminated"),
        F.coalesce(F.col("closing_reason") == "CHURNED", F.lit(False)).alias("churned"),
        F.coalesce(
            (F.col("closing_reason") == "TERMINATED") & (F.col("closing_details") == "Prohibited"), F.lit(False)
        ).alias("prohibited"),
        mentions_fraud(F.col("closing_details")).alias("fraud_closure"),
    )


def label_rule(rules: C.LabelRules) -> Column:
    """The nine labels; the first matching rule wins."""
    term = F.col("terminated")
    high = (F.col("cb_rate") > rules.high_cb_rate) | ((F.col("cb_amount") > 0) & (F.col("gpv_amount") == 0))
    high = F.coalesce(high, F.lit(False))
    loss = F.col("loss_amount") > 0
    bot = (
        term & ~high & ~loss & ~F.col("churned") & ~F.col("prohibited")
        & F.coalesce(F.col("decline_rate") > rules.bot_decline_rate, F.lit(False))
        & ((F.col("decline_count") + F.col("gpv_count")) > rules.bot_min_attempts)
    )
    return (
        F.when(bot, "botattack")
        .when(term & F.col("fraud_closure"), "FRAUD")
        .when(~term & ~high & loss, "High_risk_4")
        .when(~term & high & ~loss, "High_risk_2")
        .when(~term & high & loss, "High_risk_1")
        .when(term & ~high & loss, "Fraud_2")
        .when(term & high & ~loss, "High_risk_0")
        .when(term & high & loss, "Fraud_1")
        .otherwise("not_fraud")
    )


def merchant_labels(rates: DataFrame, rules: C.LabelRules) -> DataFrame:
    return rates.select("merchant_id", label_rule(rules).alias("label"))


def _on_dates(dates: Sequence[dt.date], since: Column, until: Column | None = None) -> Column:
    """The dates after ``since`` and, if that isn't null, up to ``until``, one row each."""
    held = F.array(*[F.struct(F.lit(d).alias("day"), F.lit(utc(d.year, d.month, d.day)).alias("at")) for d in dates])
    inside = F.filter(held, lambda d: (d["at"] > since) & (F.lit(True) if until is None else until.isNull() | (d["at"] <= until)))
    return F.explode(F.transform(inside, lambda d: d["day"])).alias("as_of")


def chargebacks_as_of(chargebacks: DataFrame, dates: Sequence[dt.date], cfg: Config) -> DataFrame:
    """The version of each label chargeback that would have been chosen on each date.

    A version holds from when it is recorded until a later record of the same chargeback.
    """
    versions = chargebacks.where(_counts_for_labels(cfg)).select(
        "chargeback_id", F.coalesce("updated_ts", "ts").alias("known"),
        F.struct("updated_ts", (-F.col("amount_minor")).alias("refund"), "merchant_id").alias("v"))
    in_time = Window.partitionBy("chargeback_id").orderBy("known")
    # One row per time of record; the greatest version so far is the one in force.
    held = versions.groupBy("chargeback_id", "known").agg(F.max("v").alias("v")).select(
        "chargeback_id", "known", F.max("v").over(in_time).alias("v"), F.lead("known").over(in_time).alias("until"))
    return held.select("chargeback_id", "v.merchant_id", F.col("v.refund").alias("refund"),
                       _on_dates(dates, F.col("known"), F.col("until")))


def lost_debits_as_of(ledger: DataFrame, payouts: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Chargebacks with a failed debit attempt on each date: (as_of, chargeback_id).

    An attempt counts from its first record until one of a smaller amount is known for the same reference.
    """
    smaller = Window.partitionBy("ref_id").orderBy("amount_minor").rangeBetween(Window.unboundedPreceding, -1)
    attempts = _attempts_with_payouts(ledger, payouts).withColumn("until", F.min("known").over(smaller))
    return attempts.where(_failed()).select(
        F.col("parent_id").alias("chargeback_id"), _on_dates(dates, F.col("known"), F.col("until"))).distinct()


def merchant_labels_as_of(current: DataFrame, chargebacks: DataFrame, ledger: DataFrame, payouts: DataFrame,
                          dates: Sequence[dt.date], cfg: Config) -> DataFrame:
    """Totals, rates and label of each merchant with volume as they stood on each date, all dates in one pass.

    Only payments made and records known before a date count for it. Closures carry no date,
    so every merchant is taken as active.
    """
    sale, decline = is_successful(), F.coalesce(is_declined(), F.lit(False))
    starts = [F.lit(utc(d.year, d.month, d.day)) for d in dates]
    # Payments are added up between dates first, then each sum is counted for all later dates.
    slot = sum((F.col("ts") >= s).cast("int") for s in starts)
    volume = current.where((F.col("ts") >= F.lit(cfg.label_start_ts)) & (sale | decline)).groupBy("merchant_id", slot.alias("slot")).agg(
        F.max("ts").alias("last"), F.sum(F.when(sale, F.col("amount"))).alias("amount"),
        F.count_if(sale).alias("sales"), F.count_if(decline).alias("declines"))
    activity = volume.select("merchant_id", "amount", "sales", "declines", _on_dates(dates, F.col("last"))).groupBy(
        "as_of", "merchant_id").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("gpv_amount"), F.sum("sales").alias("gpv_count"),
        F.sum("declines").alias("decline_count")).where("gpv_count > 0")
    lost = lost_debits_as_of(ledger, payouts, dates).withColumn("lost", F.lit(True))
    amount = minor_to_major(F.col("refund"))
    charged = chargebacks_as_of(chargebacks, dates, cfg).join(lost, ["as_of", "chargeback_id"], "left").groupBy(
        "as_of", "merchant_id").agg(
        F.sum(amount).cast("decimal(28,2)").alias("cb_amount"), F.count(F.lit(1)).alias("cb_count"),
        F.sum(F.when(F.col("lost"), amount)).cast("decimal(28,2)").alias("loss_amount"), F.count("lost").alias("loss_count"))
    rates = activity.join(charged, ["as_of", "merchant_id"], "left").select("as_of", "merchant_id", *_totals_and_rates())
    closures = ("terminated", "churned", "prohibited", "fraud_closure")
    return rates.withColumns({c: F.lit(False) for c in closures}).withColumn("label", label_rule(cfg.label_rules)).drop(*closures)


def fraud_class(rules: C.LabelRules) -> Column:
    """1 for a fraud-type label whose chargebacks mostly failed to recover, or a fraud closure."""
    gated = F.col("label").isin(*C.FRAUD_LABELS) & (F.col("debit_failure_rate") > rules.debit_failure_gate)
    closure = F.col("terminated") & F.col("fraud_closure")
    return F.when(F.coalesce(gated, F.lit(False)) | F.coalesce(closure, F.lit(False)), 1).otherwise(0).cast("int")


def payment_targets(spine: DataFrame, rates: DataFrame, rules: C.LabelRules) -> DataFrame:
    """Each spine payment with its merchant's label (null if none) and the binary class."""
    merchant = rates.select(
        "merchant_id", label_rule(rules).alias("label"), "debit_failure_rate", "terminated", "fraud_closure"
    )
    return spine.select("txn_id", "merchant_id", "ts", "amount").join(merchant, "merchant_id", "left").select(
        "txn_id", "merchant_id", "ts", "amount", "label", fraud_class(rules).alias("class")
    )


def merchant_classes(merchants: DataFrame, rates: DataFrame, rules: C.LabelRules) -> DataFrame:
    """The class that :func:`payment_targets` gives all payments of each merchant."""
    rated = rates.select("merchant_id", label_rule(rules).alias("label"), "debit_failure_rate", "terminated", "fraud_closure")
    return merchants.select("merchant_id").join(rated, "merchant_id", "left").select("merchant_id", fraud_class(rules).alias("class"))


def portfolio_loss_rate(rates: DataFrame) -> DataFrame:
    """Unrecovered losses as a percentage of successful volume, over merchants with volume."""
    agg = rates.agg(
        F.sum("gpv_amount").cast("decimal(38,2)").alias("total_gpv"),
        F.coalesce(F.sum("loss_amount"), F.lit(0)).cast("decimal(38,2)").alias("total_loss"),
    )
    return agg.select(
        "total_gpv", "total_loss",
        F.try_divide(F.col("total_loss").cast("double") * 100.0, F.col("total_gpv").cast("double"))
        .alias("loss_rate_pct"),
    )


def label_distribution(labels: DataFrame) -> DataFrame:
    """Merchants per label and their share of all labelled merchants."""
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("merchants"))
    return share_of_total(counts, "merchants", "share")


def share_of_total(counts: DataFrame, count_col: str, share_col: str) -> DataFrame:
    """Add each group's share of the total; ``counts`` is a small grouped result."""
    total = F.sum(count_col).over(Window.partitionBy())
    return counts.withColumn(share_col, F.try_divide(F.col(count_col).cast("double"), total.cast("double")))
