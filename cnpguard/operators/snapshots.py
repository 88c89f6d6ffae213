"""Snapshot selection and de-duplication.

Source tables repeat rows per ``snap_date``. These operators pick the rows a job
should see: the newest snapshot (overall or within a scope such as a region),
the snapshots recent enough relative to ``as_of``, or the newest row per key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cnpguard.sources.tables import write_and_reload


def latest_snapshot(df: DataFrame, snap_col: str = "snap_date", scope: Sequence[str] | None = None) -> DataFrame:
    """Rows whose snapshot date is the greatest, overall or within each ``scope`` group.

    Overall, the maximum is a scalar subquery, so a table partitioned by snapshot date is
    read only in its newest partition. Within a scope, the
    per-scope maxima (one row per scope value) are written first, so Spark knows their size and
    broadcasts them while they are small: a region with most of the rows then never meets in
    one task. A null scope value is its own group.
    """
    if not scope:
        return df.where(F.col(snap_col) == df.agg(F.max(snap_col)).scalar())
    keys = list(scope)
    tops = write_and_reload(df.groupBy(*keys).agg(F.max(snap_col).alias("_top")), "newest_snapshots")
    cond = [df[k].eqNullSafe(tops[k]) for k in keys] + [df[snap_col] == tops["_top"]]
    return df.join(tops, cond, "left_semi")


def recent_snapshots(df: DataFrame, floor: dt.date, snap_col: str = "snap_date") -> DataFrame:
    """Rows with ``snap_date >= floor``; two snapshots can both be present."""
    return df.where(F.col(snap_col) >= F.lit(floor))


def newest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Exactly one row per key: the first by ``order``.

    ``row_number() == 1`` is planned as a window group limit, so each task keeps
    only its local winners before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_rows(df: DataFrame, key: str, floor: dt.date, snap_col: str = "snap_date") -> DataFrame:
    """Rows of recent snapshots, one per ``key`` from its greatest snapshot.

    Rows equal in ``(snap_col, key)`` are copies, so keeping any one of them is exact.
    """
    return newest_per_key(recent_snapshots(df, floor, snap_col), [key], [F.col(snap_col).desc()])
