"""Payment populations: current rows, successful and declined attempts, the spine.

The *spine* is the scored population: each successful card-not-present payment of
the period that has a root US tender. Every payment-level feature is keyed by
its ``txn_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cnpguard.config import Config
from cnpguard.operators.snapshots import current_rows, latest_snapshot


def is_successful() -> Column:
    """Successful sale volume (GPV) of a real merchant."""
    return F.coalesce(F.col("is_gpv"), F.lit(False)) & (F.col("party_type") == "MERCHANT")


def is_card_not_present() -> Column:
    """Presence known and not exactly 'Present' (so 'PRESENT' counts as not present)."""
    return F.col("presence").isNotNull() & (F.col("presence") != "Present")


def is_declined() -> Column:
    """An authorisation or sale attempt whose processor status is known and not successful."""
    return (
        (F.col("party_type") == "MERCHANT")
        & F.col("action").isin("A", "S")
        & F.col("processor_status").isNotNull()
        & (F.col("processor_status") != "Successful")
    )


def in_period(start: dt.datetime, end: dt.datetime, ts: str = "ts") -> Column:
    """``start <= ts < end``, compared on the raw timestamp so it reaches the scan."""
    return (F.col(ts) >= F.lit(start)) & (F.col(ts) < F.lit(end))


def current_payments(payments: DataFrame, cfg: Config) -> DataFrame:
    """Payments of the recent snapshots, one row per ``txn_id`` from its newest snapshot."""
    return current_rows(payments, "txn_id", cfg.snapshot_floor)


def root_us_tenders(tenders: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Root tenders of the newest US snapshot, one per ``txn_id`` with its smallest uuid.

    With ``only``, a table of distinct ``txn_id``, those of other payments are left out.
    """
    roots = latest_snapshot(tenders.where(F.col("region") == "US")).where(F.col("parent_id").isNull())
    return (
        (roots if only is None else roots.join(only, "txn_id"))
        .groupBy("txn_id")
        .agg(F.min("txn_uuid").alias("txn_uuid"))
    )


def _is_scored(cfg: Config) -> Column:
    return is_successful() & is_card_not_present() & in_period(cfg.period.start, cfg.period.end)


def build_spine(current: DataFrame, tenders: DataFrame, cfg: Config) -> DataFrame:
    """Successful CNP payments of the period joined to their root US tender.

    Both sides are keyed by ``txn_id`` (the current-row window already hashes
    payments on it), so the inner join adds no extra shuffle of the payments.
    """
    payments = current.where(_is_scored(cfg)).select("merchant_id", "txn_id", "ts", "amount")
    return payments.join(root_us_tenders(tenders), "txn_id", "inner").select(
        "merchant_id", "txn_id", "txn_uuid", "ts", "amount"
    )


def with_root_mark(current: DataFrame, tenders: DataFrame) -> DataFrame:
    """All current payments; ``has_root`` is true for those that have a root US tender, else null."""
    return current.join(root_us_tenders(tenders).select("txn_id", F.lit(True).alias("has_root")), "txn_id", "left")


def marked_spine(marked: DataFrame, cfg: Config, *more: str) -> DataFrame:
    """The spine, without tender uuids, from the result of :func:`with_root_mark`, with columns ``more`` of its rows."""
    return marked.where(F.col("has_root") & _is_scored(cfg)).select("merchant_id", "txn_id", "ts", "amount", *more)


def spine_merchants(spine: DataFrame) -> DataFrame:
    return spine.select("merchant_id").distinct()


def declined_payments(current: DataFrame, spine: DataFrame, cfg: Config) -> DataFrame:
    """Declined attempts above the floor, at any time and presence, of spine merchants."""
    return (
        current.where(is_declined() & (F.col("amount") > F.lit(cfg.decline_min_amount)))
        .select("merchant_id", "txn_id", "ts", "amount")
        .join(spine_merchants(spine), "merchant_id", "left_semi")
    )


def first_attempt(current: DataFrame, spine: DataFrame, cfg: Config) -> DataFrame:
    """Per spine merchant, the earliest successful or declined attempt above the floor.

    Attempts are reduced to one row per merchant before the join, so a busy merchant's
    payments never meet in one task.
    """
    return (
        current.where(
            (is_successful() | is_declined()) & (F.col("amount") > F.lit(cfg.decline_min_amount))
        )
        .groupBy("merchant_id")
        .agg(F.min("ts").alias("first_attempt_ts"))
        .join(spine_merchants(spine), "merchant_id", "left_semi")
    )
