"""Joins in which a few keys hold much of the rows, such as one merchant with a third of all payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot from this share of all rows on, so there are at most a thousand of them.
HOT_SHARE = 0.001


def hot_keys(rows: DataFrame, key: str, share: float = HOT_SHARE, least: int = 0) -> DataFrame:
    """Keys with more than ``share`` of all rows: (key, parts), in parts of about that share.

    There are fewer than 1 / share such keys, and fewer than 2 / share parts, at any number of rows.
    Keys with ``least`` rows or fewer are never hot.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    most = counts.agg(F.sum("n")).scalar() * share
    return counts.where((F.col("n") > most) & (F.col("n") > least)).select(key, F.ceil(F.col("n") / most).cast("int").alias("parts"))


def join_split(rows: DataFrame, table: DataFrame, key: str, spread: str, hot: DataFrame) -> DataFrame:
    """Left join of ``rows`` with ``table``, which has one row per key, splitting the keys in ``hot``.

    Rows of a hot key are dealt over its parts by their value of ``spread``, and its row of
    ``table`` is copied to each part. All other keys are joined as usual, in the same shuffle.
    """
    few = F.broadcast(hot)  # bounded, see hot_keys
    parts = F.coalesce("parts", F.lit(1))
    dealt = rows.join(few, key, "left").withColumn("_part", F.pmod(F.xxhash64(spread), parts).cast("int")).drop("parts")
    copied = table.join(few, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")
    return dealt.join(copied, [key, "_part"], "left").drop("_part")
