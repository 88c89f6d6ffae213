"""Point-in-time history: what a merchant had done strictly before each payment.

The direct formulation is a range join (each payment against every earlier event of
its merchant), which is quadratic per merchant. Here it is one sorted pass instead:

1. A merchant's events and query points are shuffled to one place and sorted by time; a
   running sum adds the events that precede each point.
2. Busy merchants (see ``BUSY_ROWS``) are first split by time bucket (``Config.history_bucket_us``).
   Their events are also added up per bucket, and a running total over buckets puts the total of
   all *earlier buckets* at the head of each. A merchant holding a third of all rows is thereby
   spread over all of its buckets instead of landing on one task.
3. Rows stay narrow until they are sorted: time, the number of the copy they are, and few values. Tasks then
   go through them in order once and keep one sum per measure, so no group of rows is held in memory. Only
   where columns of the key join the points is it a window, as Spark then knows that the points stay in place.
4. Where a caller knows the period that all points lie in, whatever comes before it is added up per
   merchant first, and whatever comes after it is left out: neither is sorted among the points.

Windows ``[t - N, t)`` are differences of two totals. Rather than looking up each
point at ``t - N`` too, every event gets a negated copy shifted ``N`` later: the
total strictly before ``t`` over the original and its copy is exactly the events in
``[t - N, t)``. Sums of exact decimals stay exact.

Ordering ties: a point sorts before an event with the same ``(us, tie)``, so an event
counts only when strictly earlier. Events that must be strictly earlier in *time*
use ``tie = TIME_ONLY`` (sorting after every point at that instant); events ordered
by ``(ts, txn_id)`` carry their ``txn_id`` as the tie.

The same pass finds the *latest* value before each point: with maxima instead of sums,
the greatest ``(time, value)`` so far is the value in force (:func:`latest_before`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cnpguard.config import DAY_US
from cnpguard.operators.hot_keys import hot_keys

TIME_ONLY = 2**63 - 1
# A merchant is split by time bucket from this many events and points on, if it is hot as well.
BUSY_ROWS = 50_000
_POINT = -1
_WHOLE = -(2**63)  # the bucket of a merchant that is not split


@dataclass(frozen=True)
class Events:
    """Events of one family: ``rows`` of key, ``us``, ``tie`` and values ``_v0``, ``_v1``, ...

    Copy 0 is the event itself, copy ``i`` its negative, ``horizons[i - 1]`` days later. ``measures``
    gives the value and the copies that each measure adds up.
    """

    rows: DataFrame
    horizons: Sequence[int]
    measures: Mapping[str, tuple[int, tuple[int, ...]]]


def micros(ts: str | Column) -> Column:
    """Epoch microseconds of a timestamp column."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def epoch_micros(ts: dt.datetime) -> int:
    """Epoch microseconds of an instant, exactly."""
    return (ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def _bucket(us: Column, bucket_us: int) -> Column:
    return ((us - F.pmod(us, F.lit(bucket_us))) / F.lit(bucket_us)).cast("long")


def horizon_suffix(days: int) -> str:
    return f"{days}d"


def _family(df: DataFrame, key: str, us: Column, values: Sequence[Column], tie: Column | None, horizons: Sequence[int],
            measures: Mapping[str, tuple[int, tuple[int, ...]]]) -> Events:
    when = (tie if tie is not None else F.lit(TIME_ONLY)).cast("long")
    return Events(df.select(F.col(key), us.alias("us"), when.alias("tie"), *[v.alias(f"_v{i}") for i, v in enumerate(values)]),
                  horizons, measures)


def event_copies(
    df: DataFrame,
    key: str,
    us: Column,
    values: Mapping[str, Column],
    horizons: Sequence[int],
    lifetime: bool,
    tie: Column | None = None,
) -> Events:
    """Events carrying measures ``{name}_{N}d`` (and ``{name}_lifetime``).

    ``values`` maps a measure stem (for instance ``decline_amount``) to the event's
    value. The event itself adds its value to every horizon (and lifetime); one
    copy per horizon ``N``, shifted ``N`` days later, subtracts it from horizon ``N``.
    """
    measures = {}
    for at, stem in enumerate(values):
        if lifetime:
            measures[f"{stem}_lifetime"] = (at, (0,))
        measures.update({f"{stem}_{horizon_suffix(n)}": (at, (0, i + 1)) for i, n in enumerate(horizons)})
    return _family(df, key, us, list(values.values()), tie, horizons, measures)


def plain_events(df: DataFrame, key: str, us: Column, measures: Mapping[str, Column],
                 tie: Column | None = None) -> Events:
    """Events for measures with no horizon: each adds its values once."""
    return _family(df, key, us, list(measures.values()), tie, (), {name: (i, (0,)) for i, name in enumerate(measures)})


def totals_before(
    points: DataFrame,
    events: Sequence[Events],
    measures: Sequence[str],
    key: str = "merchant_id",
    us: str = "us",
    tie: str = "tie",
    bucket_us: int = DAY_US,
    bucket_totals: Sequence[Events] | None = None,
    busy_rows: int = BUSY_ROWS,
    within: tuple[int, int] | None = None,
    beside: DataFrame | None = None,
) -> DataFrame:
    """For each point, the sum of every measure over its key's events strictly before it.

    ``points`` has ``key``, ``us``, ``tie`` and any payload columns; each family of events has
    some of ``measures``. Output: the point rows with one column per measure, 0 where nothing precedes.

    A caller that keeps totals per bucket passes them as ``bucket_totals``, in the same families;
    ``events`` then needs only the events of buckets that hold points.

    ``within`` is the period (first instant, first instant after it) that has all points, if known.
    ``beside`` has one row per key. Its columns are added to the key's points where these already
    lie, so points with many measures aren't shuffled again.
    """
    out = _running(points, events, list(measures), F.sum, key, us, tie, bucket_us, bucket_totals, busy_rows, within, beside)
    return out.withColumns({m: F.coalesce(F.col(m), F.lit(0)) for m in measures})


def latest_before(points: DataFrame, versions: DataFrame, value: str, key: str = "merchant_id",
                  us: str = "us", tie: str = "tie", bucket_us: int = DAY_US) -> DataFrame:
    """For each point, its key's greatest ``value`` among versions strictly before it, null without one.

    ``value`` is a struct that starts with the version's time, so the greatest is the latest;
    its further fields settle ties.
    """
    family = plain_events(versions, key, F.col(us), {value: F.col(value)}, F.col(tie))
    return _running(points, [family], [value], F.max, key, us, tie, bucket_us)


def _copies(events: Sequence[Events], key: str) -> DataFrame:
    """All copies of all events as narrow rows; copy ``i`` of family ``f`` has the number ``_number(f, i)``."""
    width = max(len([c for c in e.rows.columns if c.startswith("_v")]) for e in events)
    frames = []
    for f, e in enumerate(events):
        own = [c for c in e.rows.columns if c.startswith("_v")]

        def copy(i: int, shift: int) -> Column:
            return F.struct(F.lit(_number(f, i)).alias("_copy"), F.lit(shift).cast("long").alias("_shift"),
                            *[(-F.col(c) if i else F.col(c)).alias(c) for c in own])

        each = F.array(copy(0, 0), *[copy(i, n * DAY_US) for i, n in enumerate(e.horizons, 1)])
        rows = e.rows.where("us IS NOT NULL").select(key, F.col("us").alias("_us"), "tie", F.inline(each))
        frames.append(rows.select(key, (F.col("_us") + F.col("_shift")).alias("us"), "tie", "_copy", *own,
                                  *[F.lit(None).cast("long").alias(f"_v{i}") for i in range(len(own), width)]))
    return reduce(DataFrame.unionByName, frames)


def _condensed(copies: DataFrame, combine: Callable[[str], Column], key: str, within: tuple[int, int]) -> DataFrame:
    """The same copies for points in a period: one row per key and number for all before it, none after it."""
    first, after = within
    values = [c for c in copies.columns if c.startswith("_v")]
    before = copies.where(F.col("us") < first).groupBy(key, "_copy").agg(*[combine(v).alias(v) for v in values])
    return copies.where((F.col("us") >= first) & (F.col("us") < after)).unionByName(
        before.withColumns({"us": F.lit(first - 1).cast("long"), "tie": F.lit(TIME_ONLY)}))


def _number(family: int, copy: int) -> int:
    return 100 * family + copy


def _changes(column: pa.Array) -> np.ndarray:
    """Whether each value but the first differs from the one before it; nulls are equal."""
    before, after = column[:-1], column[1:]
    differ = pc.fill_null(pc.not_equal(before, after), False)
    return pc.or_(differ, pc.xor(before.is_null(), after.is_null())).to_numpy(zero_copy_only=False)


def _sums_so_far(wanted: Sequence[tuple[int, Sequence[int]]]) -> Callable[..., Column]:
    """A function of key, bucket, copy number and values that gives each point its sums over the rows of its bucket up to it.

    ``wanted`` has, for each sum, the value and the copies that it adds up. Sums run on from one batch of a task's
    rows to the next, so rows must be sorted. Those that are no points get an empty list.
    """
    counts = np.zeros((len(wanted), max(max(copies) for _, copies in wanted) + 101), dtype=bool)  # the last place is that of points
    for m, (_, copies) in enumerate(wanted):
        counts[m, list(copies)] = True

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        last, carried = None, np.zeros(len(wanted), dtype=np.int64)
        for key, bucket, copy, *values in batches:
            n = len(copy)
            if not n:
                yield pa.array([], pa.list_(pa.int64()))
                continue
            copy = copy.to_numpy()
            values = [pc.fill_null(v, 0).to_numpy() for v in values]
            head = np.maximum.accumulate(np.where(np.append(True, _changes(key) | _changes(bucket)), np.arange(n), 0))
            if last != (key[0], bucket[0]):
                carried[:] = 0
            last = key[n - 1], bucket[n - 1]
            ends = np.append(np.flatnonzero(copy == _POINT), n - 1)  # the last row's sums are carried on
            upto = np.zeros(n + 1, dtype=np.int64)
            sums = np.empty((len(ends), len(wanted)), dtype=np.int64)
            for m, (at, _) in enumerate(wanted):
                np.cumsum(np.where(counts[m][copy], values[at], 0), out=upto[1:])
                sums[:, m] = upto[ends + 1] - upto[head[ends]]
            sums[head[ends] == 0] += carried
            carried = sums[-1].copy()
            offsets = np.append(0, np.cumsum(copy == _POINT)) * len(wanted)
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(sums[:-1].ravel()))

    # Not deterministic, as a row's sums depend on those before it: no filter may then be applied earlier.
    return F.arrow_udf("array<bigint>")(run).asNondeterministic()


def _running(points: DataFrame, events: Sequence[Events], measures: list[str], combine: Callable[[str], Column],
             key: str, us: str, tie: str, bucket_us: int, bucket_totals: Sequence[Events] | None = None,
             busy_rows: int = BUSY_ROWS, within: tuple[int, int] | None = None, beside: DataFrame | None = None) -> DataFrame:
    """The points with every measure combined over the events before them, null where nothing precedes."""
    pts = points.where(F.col(us).isNotNull()).withColumnsRenamed({us: "us", tie: "tie"})
    busy = None
    if bucket_totals is None:
        keys = reduce(DataFrame.unionByName, [e.rows.select(key) for e in events], pts.select(key))
        busy = F.broadcast(hot_keys(keys, key, least=busy_rows).select(key, F.lit(True).alias("_busy")))  # bounded, see hot_keys

    def placed(rows: DataFrame) -> DataFrame:
        """Rows with their bucket."""
        if busy is None:
            return rows.withColumn("_bucket", _bucket(F.col("us"), bucket_us))
        return rows.join(busy, key, "left").withColumn("_bucket", F.when(F.col("_busy"), _bucket(F.col("us"), bucket_us)).otherwise(F.lit(_WHOLE))).drop("_busy")

    copies = _copies(events, key)
    ev, pts = placed(copies if within is None else _condensed(copies, combine, key, within)), placed(pts)
    values = [c for c in ev.columns if c.startswith("_v")]

    # What all earlier buckets come to, looked up only for buckets that hold points.
    summed = ev if bucket_totals is None else placed(_copies(bucket_totals, key))
    split = F.col("_bucket") != _WHOLE
    per_bucket = summed.where(split).groupBy(key, "_bucket", "_copy").agg(*[combine(v).alias(v) for v in values])
    numbers = F.array(*[F.lit(_number(f, i)) for f, e in enumerate(events) for i in range(len(e.horizons) + 1)])
    held = pts.where(split).select(key, "_bucket").distinct()
    markers = held.select(
        key, "_bucket", F.explode(numbers).alias("_copy"), F.lit(True).alias("_marker"))
    earlier = Window.partitionBy(key, "_copy").orderBy("_bucket").rangeBetween(Window.unboundedPreceding, -1)
    first = F.lit(-(2**63)).cast("long")
    prefix = (
        per_bucket.withColumn("_marker", F.lit(False)).unionByName(markers, allowMissingColumns=True)
        .select(key, "_bucket", "_copy", "_marker", *[combine(v).over(earlier).alias(v) for v in values])
        .where(F.col("_marker") & reduce(Column.__or__, [F.col(v).isNotNull() for v in values]))
        .select(key, "_bucket", first.alias("us"), first.alias("tie"), "_copy", *values)
    )

    payload = [c for c in pts.columns if c not in (key, "us", "tie", "_bucket") and c not in measures]
    timeline = (
        ev.unionByName(prefix)
        .unionByName(pts.select(key, "us", "tie", "_bucket", *payload, F.lit(_POINT).alias("_copy")), allowMissingColumns=True)
        .repartition(key, "_bucket").sortWithinPartitions(key, "_bucket", "us", "tie", "_copy")
    )
    found = {name: (at, [_number(f, i) for i in copies]) for f, e in enumerate(events) for name, (at, copies) in e.measures.items()}
    if combine is F.sum and beside is None:
        sums = _sums_so_far([found[m] for m in measures])
        counted = timeline.withColumn("_sums", sums(key, "_bucket", "_copy", *[F.col(v).cast("long") for v in values]))
        combined = [F.get("_sums", F.lit(i)).alias(m) for i, m in enumerate(measures)]
    else:
        running = (
            Window.partitionBy(key, "_bucket")
            .orderBy("us", "tie", "_copy")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        own = {m: F.when(F.col("_copy").isin(found[m][1]), F.col(f"_v{found[m][0]}")) for m in measures}
        counted = timeline.withColumns({m: combine(v).over(running) for m, v in own.items()})
        combined = [F.col(m) for m in measures]
    out = counted.where(F.col("_copy") == _POINT).select(
        key, "_bucket", F.col("us").alias(us), F.col("tie").alias(tie), *payload, *combined)
    if beside is not None:
        everywhere = beside.join(held, key, "left").withColumn("_bucket", F.coalesce("_bucket", F.lit(_WHOLE)))
        out = out.join(everywhere, [key, "_bucket"], "left")
    return out.drop("_bucket")


def cents(amount: Column) -> Column:
    """Exact integer cents of a ``decimal(18,2)`` amount; long sums stay in fast primitive code."""
    return (amount * F.lit(100)).cast("long")


def from_cents(total: Column) -> Column:
    """Exact ``decimal(28,2)`` dollars from a total in cents."""
    return (total.cast(T.DecimalType(28, 0)) / F.lit(100)).cast(T.DecimalType(28, 2))


def as_decimal_total(col: str) -> Column:
    """A summed cents measure as exact ``decimal(28,2)`` dollars."""
    return from_cents(F.col(col)).alias(col)
