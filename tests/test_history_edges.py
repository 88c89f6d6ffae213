"""Point-in-time history on small hand-built rows: window edges, ties, buckets, brute force."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cnpguard.config import DAY_US, DEFAULT, Config
from cnpguard.operators import features as feat
from cnpguard.operators import history

UTC = dt.timezone.utc
SPINE = T.StructType([
    T.StructField("merchant_id", T.StringType()), T.StructField("txn_id", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("amount", T.DecimalType(18, 2)),
])
EVENTS = T.StructType([
    T.StructField("merchant_id", T.StringType()), T.StructField("txn_id", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("amount", T.DecimalType(18, 2)),
])


def test_decline_window_edges(spark):
    t = dt.datetime(2024, 1, 15, 12, tzinfo=UTC)
    us = dt.timedelta(microseconds=1)
    spine = spark.createDataFrame([("m", 1, t, Decimal("1.00"))], SPINE)
    declines = spark.createDataFrame([
        ("m", 10, t - dt.timedelta(days=14) - us, Decimal("10")),
        ("m", 11, t - dt.timedelta(days=14), Decimal("20")),
        ("m", 12, t - dt.timedelta(days=3), Decimal("40")),
        ("m", 13, t - us, Decimal("80")),
        ("m", 14, t, Decimal("160")),
        ("other", 15, t - us, Decimal("999")),
    ], EVENTS)
    row = feat.decline_history_features(declines, spine, DEFAULT).first()
    assert (row["decline_amount_lifetime"], row["decline_count_lifetime"]) == (Decimal("150.00"), 4)
    assert (row["decline_amount_14d"], row["decline_count_14d"]) == (Decimal("140.00"), 3)
    assert (row["decline_amount_7d"], row["decline_count_7d"]) == (Decimal("120.00"), 2)
    assert (row["decline_amount_3d"], row["decline_count_3d"]) == (Decimal("120.00"), 2)
    assert (row["decline_amount_1d"], row["decline_count_1d"]) == (Decimal("80.00"), 1)


def test_lifetime_gpv_orders_ties_by_txn_id(spark):
    t = dt.datetime(2023, 3, 1, tzinfo=UTC)
    cols = ["merchant_id", "txn_id", "ts", "amount", "is_gpv", "party_type", "presence"]
    current = spark.createDataFrame([
        ("m", 1, t, Decimal("5.00"), True, "MERCHANT", "Present"),
        ("m", 2, t, None, True, "MERCHANT", "Ecommerce"),
        ("m", 3, t, Decimal("7.00"), True, "MERCHANT", "Ecommerce"),
        ("m", 4, t - dt.timedelta(days=1), Decimal("1.00"), False, "MERCHANT", "Ecommerce"),
    ], cols)
    spine = current.where("txn_id in (1, 2, 3)").select("merchant_id", "txn_id", "ts", "amount")
    rows = {r["txn_id"]: r for r in feat.lifetime_gpv(current, spine, DEFAULT).collect()}
    assert (rows[1]["lifetime_gpv_amount"], rows[1]["lifetime_gpv_count"]) == (None, 0)
    assert (rows[2]["lifetime_gpv_amount"], rows[2]["lifetime_gpv_count"]) == (Decimal("5.00"), 1)
    assert (rows[3]["lifetime_gpv_amount"], rows[3]["lifetime_gpv_count"]) == (Decimal("5.00"), 2)
    rolling = {r["txn_id"]: r for r in feat.rolling_gpv_features(current, spine, DEFAULT).collect()}
    assert all(rolling[i]["gpv_count_1d"] == 0 for i in (1, 2, 3))


def _random_rows(seed: int, n_events: int, n_points: int):
    rng = random.Random(seed)
    base = dt.datetime(2023, 1, 1, tzinfo=UTC)
    merchants = ["hot"] * 6 + ["a", "b", "c"]
    # Made-up timestamps on a coarse grid so that ties and exact window edges occur.
    def when():
        return base + dt.timedelta(hours=6 * rng.randrange(0, 4 * 40))
    events = [(rng.choice(merchants), 1000 + i, when(), Decimal(rng.randrange(1, 10000)) / 100)
              for i in range(n_events)]
    points = [(rng.choice(merchants), i, when(), Decimal("1.00")) for i in range(n_points)]
    return events, points


def _brute_force(events, points, days):
    out = {}
    for m, pid, t, _ in points:
        amount = sum((a for em, _, et, a in events if em == m and t - dt.timedelta(days=days) <= et < t),
                     Decimal("0"))
        count = sum(1 for em, _, et, _ in events if em == m and t - dt.timedelta(days=days) <= et < t)
        life = sum(1 for em, _, et, _ in events if em == m and et < t)
        out[pid] = (amount, count, life)
    return out


@pytest.mark.parametrize("bucket_hours", [1, 24, 24 * 30])
def test_timeline_matches_brute_force_for_any_bucket_width(spark, bucket_hours):
    events, points = _random_rows(7, 400, 120)
    cfg = Config(history_bucket_us=bucket_hours * 3600 * 1_000_000)
    ev = spark.createDataFrame(events, EVENTS).repartition(5)
    sp = spark.createDataFrame(points, SPINE).repartition(3)
    got = {r["txn_id"]: r for r in feat.decline_history_features(ev, sp, cfg).collect()}
    for days in cfg.horizons_days:
        expect = _brute_force(events, points, days)
        for pid, (amount, count, life) in expect.items():
            assert got[pid][f"decline_amount_{days}d"] == amount
            assert got[pid][f"decline_count_{days}d"] == count
            assert got[pid]["decline_count_lifetime"] == life
    assert DAY_US == 86_400_000_000


def test_later_events_never_change_history(spark):
    events, points = _random_rows(11, 200, 60)
    last = max(t for _, _, t, _ in points)
    later = [(m, 9000 + i, last + dt.timedelta(hours=1 + i), Decimal("5.00")) for i, (m, _, _, _) in
             enumerate(events[:30])]
    sp = spark.createDataFrame(points, SPINE)
    before = feat.decline_history_features(spark.createDataFrame(events, EVENTS), sp, DEFAULT)
    after = feat.decline_history_features(spark.createDataFrame(events + later, EVENTS), sp, DEFAULT)
    assert sorted(before.collect()) == sorted(after.collect())


@pytest.mark.parametrize("busy_rows", [0, 10**6])
def test_busy_merchants_split_by_bucket_have_the_same_totals(spark, busy_rows):
    events, points = _random_rows(5, 300, 90)
    declines = feat.decline_events(spark.createDataFrame(events, EVENTS), DEFAULT)
    rows = history.totals_before(feat.spine_points(spark.createDataFrame(points, SPINE)), [declines],
                                 ["decline_count_7d", "decline_count_lifetime"], bucket_us=DAY_US, busy_rows=busy_rows)
    expect = {pid: (count, life) for pid, (_, count, life) in _brute_force(events, points, 7).items()}
    assert {r["txn_id"]: (r["decline_count_7d"], r["decline_count_lifetime"]) for r in rows.collect()} == expect


def _shuffled_columns(df):
    """How many columns the timeline of ``df`` has where it is shuffled."""
    return max(node.output().size() for node in _nodes(df._jdf.queryExecution().optimizedPlan())
               if node.nodeName() == "RepartitionByExpression")


def _nodes(plan):
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def test_rows_stay_narrow_in_the_shuffle(spark):
    events, points = _random_rows(3, 20, 10)
    rows = spark.createDataFrame(events, EVENTS)
    out = feat.decline_history_features(rows, spark.createDataFrame(points, SPINE), DEFAULT)
    assert _shuffled_columns(out) < len(feat.decline_measures(DEFAULT))


def test_sums_run_on_over_batches_without_a_window_over_the_points(spark):
    events, points = _random_rows(5, 300, 90)
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(batch)
    spark.conf.set(batch, "7")
    try:
        out = history.totals_before(
            feat.spine_points(spark.createDataFrame(points, SPINE)), [feat.decline_events(spark.createDataFrame(events, EVENTS), DEFAULT)],
            ["decline_count_7d", "decline_count_lifetime"])
        found = {r["txn_id"]: (r["decline_count_7d"], r["decline_count_lifetime"]) for r in out.collect()}
    finally:
        spark.conf.set(batch, usual)
    assert found == {pid: (count, life) for pid, (_, count, life) in _brute_force(events, points, 7).items()}
    names = [node.nodeName() for node in _nodes(out._jdf.queryExecution().optimizedPlan())]
    assert "Window" not in names[:names.index("RepartitionByExpression")]


@pytest.mark.parametrize("busy_rows", [0, history.BUSY_ROWS])
def test_events_outside_the_period_of_the_points_are_added_up_first(spark, busy_rows):
    rng = random.Random(3)
    first, after = 20 * DAY_US, 30 * DAY_US
    events = spark.createDataFrame(
        [(rng.choice("ab"), rng.randrange(40 * DAY_US), rng.randrange(1, 9)) for _ in range(400)] + [("a", first, 100), ("b", first - 1, 100)],
        "merchant_id string, us long, n long")
    points = spark.createDataFrame(
        [(k, i, us, i) for i, (k, us) in enumerate((k, us) for k in "abc" for us in (first, first + DAY_US + 7, after - 1))],
        "merchant_id string, id long, us long, tie long")
    family = history.event_copies(events, "merchant_id", events["us"], {"n": events["n"]}, (1, 14), lifetime=True)
    beside = spark.createDataFrame([("a", 1.5), ("c", 2.5)], "merchant_id string, share double")

    def totals(**known):
        out = history.totals_before(points, [family], ["n_lifetime", "n_1d", "n_14d"], busy_rows=busy_rows, beside=beside, **known)
        return sorted(map(tuple, out.select("id", "n_lifetime", "n_1d", "n_14d", "share").collect()))

    known = totals(within=(first, after))
    assert known == totals()
    assert [r[4] for r in known] == [1.5] * 3 + [None] * 3 + [2.5] * 3
    rows = history._condensed(history._copies([family], "merchant_id"), F.sum, "merchant_id", (first, after))
    assert rows.where(rows["us"] < first).count() == 6  # two merchants, three copies
    assert rows.where(rows["us"] >= after).isEmpty()
