"""Merchant-grain inputs: payouts, bank accounts, URLs, volume and status, closures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cnpguard import config as C
from cnpguard.config import Config
from cnpguard.operators.features import minor_to_major
from cnpguard.operators.history import TIME_ONLY, latest_before, micros
from cnpguard.operators.payments import is_declined, is_successful, spine_merchants
from cnpguard.operators.snapshots import latest_snapshot, newest_per_key, recent_snapshots


def business_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts of the newest snapshot owned by a business, with the owner as ``merchant_id``."""
    return latest_snapshot(accounts).where(F.col("owner_type") == "BUSINESS").select(
        "account_id", F.col("owner_id").alias("merchant_id")
    )


def merchant_payouts(payouts: DataFrame, accounts: DataFrame, spine: DataFrame | None) -> DataFrame:
    """Submitted positive payouts of the newest snapshot to business accounts, in dollars.

    The platform's own account is excluded. One row per ``(merchant_id, payout_id)``;
    with a spine, only its merchants are kept.
    """
    ok = latest_snapshot(payouts).where(
        (F.col("transfer_status") == "SUBMITTED")
        & (F.col("amount_minor") > 0)
        & (F.col("account_id") != C.PLATFORM_ACCOUNT)
    )
    joined = ok.join(business_accounts(accounts), "account_id", "inner")
    if spine is not None:
        joined = joined.join(spine_merchants(spine), "merchant_id", "left_semi")
    return joined.select(
        "merchant_id", "payout_id", "ts", minor_to_major(F.col("amount_minor")).alias("amount")
    ).dropDuplicates(["merchant_id", "payout_id"])


def merchant_bank_accounts(bank_accounts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Bank accounts of the newest snapshot resolved to their business, whole-row distinct."""
    return (
        latest_snapshot(bank_accounts)
        .join(business_accounts(accounts), "account_id", "inner")
        .select("merchant_id", "routing_number", "account_name", "bank_name", "country", "created_ts",
                "fingerprint")
        .distinct()
    )


def pad_routing(col: Column) -> Column:
    """Nine-character routing number, restoring lost leading zeros."""
    return F.when(F.length(col) < 9, F.lpad(col, 9, "0")).otherwise(col)


def routing_risk(bank_accounts: DataFrame) -> DataFrame:
    """Routing number of each merchant's latest bank account and its watch-list code.

    0 on the watch list, 1 when unknown, else 2. The latest account ever is used,
    even one added after a payment.
    """
    latest = newest_per_key(
        bank_accounts,
        ["merchant_id"],
        [F.col("created_ts").desc_nulls_last(), F.col("fingerprint").desc_nulls_last(),
         F.col("routing_number").desc_nulls_last()],
    )
    return latest.select("merchant_id", *routing_codes(F.col("routing_number")))


def routing_codes(number: Column) -> tuple[Column, Column]:
    """Padded ``routing_number`` and ``routing_risk``: 0 on the watch list, 1 when unknown, else 2."""
    routing = pad_routing(number)
    risk = F.when(routing.isin(*C.ROUTING_WATCHLIST), F.lit(0)).when(routing.isNull(), F.lit(1)).otherwise(F.lit(2))
    return routing.alias("routing_number"), risk.cast("int").alias("routing_risk")


def bank_risk_at_payment(bank_accounts: DataFrame, spine: DataFrame, cfg: Config) -> DataFrame:
    """Routing number and watch-list code of the account each spine payment's merchant had at that time.

    The account is the one that :func:`routing_risk` would choose among those created strictly
    before the payment; accounts without a creation time never count as earlier.
    """
    account = F.struct("created_ts", "fingerprint", "routing_number")
    added = bank_accounts.where(F.col("created_ts").isNotNull()).select(
        "merchant_id", micros("created_ts").alias("us"), F.lit(TIME_ONLY).alias("tie"), account.alias("account"))
    points = spine.select("merchant_id", "txn_id", micros("ts").alias("us"), F.col("txn_id").alias("tie"))
    return latest_before(points, added, "account", bucket_us=cfg.history_bucket_us).select(
        "txn_id", "merchant_id", *routing_codes(F.col("account.routing_number")),
        F.col("account.created_ts").alias("account_created_ts"))


def merchant_urls(merchants: DataFrame, spine: DataFrame, cfg: Config) -> DataFrame:
    """One URL per spine merchant from recent records: newest snapshot, then smallest text.

    Empty text and placeholders are values; merchants with no record get a null URL.
    """
    recent = recent_snapshots(merchants, cfg.snapshot_floor).where(F.col("url").isNotNull())
    chosen = newest_per_key(
        recent.select("merchant_id", "url", "snap_date"),
        ["merchant_id"],
        [F.col("snap_date").desc(), F.col("url").asc()],
    ).select("merchant_id", "url")
    return spine_merchants(spine).join(chosen, "merchant_id", "left").select(
        "merchant_id", "url", F.col("url").isNotNull().cast("int").alias("has_url")
    )


def payments_disabled_merchants(merchants: DataFrame, cfg: Config) -> DataFrame:
    """Merchants whose recent record carries ``enablePayment=0``."""
    return (
        recent_snapshots(merchants, cfg.snapshot_floor)
        .where(F.col("payment_attr").contains("enablePayment=0"))
        .select("merchant_id")
        .distinct()
    )


def merchant_gpv_status(current: DataFrame, merchants: DataFrame, cfg: Config) -> DataFrame:
    """Successful volume and count since the label start, and the payments-disabled status."""
    gpv = (
        current.where(is_successful() & (F.col("ts") >= F.lit(cfg.label_start_ts)))
        .groupBy("merchant_id")
        .agg(
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("gpv_amount"),
            F.count(F.lit(1)).alias("gpv_count"),
        )
    )
    disabled = payments_disabled_merchants(merchants, cfg).withColumn("_disabled", F.lit(True))
    return gpv.join(disabled, "merchant_id", "left").select(
        "merchant_id", "gpv_amount", "gpv_count",
        F.when(F.col("_disabled"), F.lit("Merchant Terminated")).otherwise(F.lit("Merchant Active"))
        .alias("status"),
    )


def merchant_decline_totals(current: DataFrame, cfg: Config) -> DataFrame:
    """Declined attempts since the label start, with no amount floor."""
    return (
        current.where(is_declined() & (F.col("ts") >= F.lit(cfg.label_start_ts)))
        .groupBy("merchant_id")
        .agg(
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("decline_amount"),
            F.count(F.lit(1)).alias("decline_count"),
        )
    )


def mentions_fraud(col: Column) -> Column:
    """'fraud' in any ASCII letter case; other scripts do not match, nor does null text."""
    return F.coalesce(ascii_lower(col).contains("fraud"), F.lit(False))


def ascii_lower(col: Column) -> Column:
    """Lower-case ASCII letters only, leaving every other character as it is."""
    return F.translate(col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def merchant_closures(merchants: DataFrame, with_volume: DataFrame, cfg: Config) -> DataFrame:
    """One closing reason and note per merchant with volume, preferring notes mentioning fraud."""
    recent = recent_snapshots(merchants, cfg.snapshot_floor).select(
        "merchant_id", "closing_reason", "closing_details", "snap_date"
    )
    cands = recent.join(with_volume.select("merchant_id"), "merchant_id", "left_semi")
    chosen = newest_per_key(
        cands,
        ["merchant_id"],
        [
            mentions_fraud(F.col("closing_details")).desc(),
            F.col("closing_details").isNotNull().desc(),
            F.col("snap_date").desc(),
            F.col("closing_reason").asc_nulls_last(),
            F.col("closing_details").asc_nulls_last(),
        ],
    )
    return with_volume.select("merchant_id").join(chosen, "merchant_id", "left").select(
        "merchant_id", "closing_reason", "closing_details"
    )


def shared_key_links(owners: DataFrame, owner: str, key: str) -> DataFrame:
    """Links (a, b) that connect all owners of a key: each owner with the smallest one of that key.

    A key held by very many owners gives one link per owner, not all their pairs. Null keys link nobody.
    """
    held = owners.select(F.col(owner).alias("a"), F.col(key).alias("key")).dropna().distinct()
    first = held.groupBy("key").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b != last")
    return held.join(first, "key").where("a != b").select("a", "b")


def merchant_groups(components: DataFrame, disabled: DataFrame) -> DataFrame:
    """Each linked merchant with its group's size and how many of the group have payments disabled."""
    members = components.join(disabled.select(F.col("merchant_id").alias("node"), F.lit(True).alias("off")), "node", "left")
    sizes = members.groupBy("component").agg(
        F.count(F.lit(1)).alias("group_merchants"), F.count("off").alias("disabled_merchants"))
    return members.join(sizes, "component").select(
        F.col("node").alias("merchant_id"), F.col("component").alias("group_id"), "group_merchants", "disabled_merchants",
        F.coalesce("off", F.lit(False)).alias("disabled"))
