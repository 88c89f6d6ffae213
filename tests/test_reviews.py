"""Review reports on small built rows and against plain restatements of the given tables."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cnpguard.config import DEFAULT
from cnpguard.operators import labels as lab
from cnpguard.operators import merchants as mer
from cnpguard.operators import metrics as met
from cnpguard.operators.graph import connected_components
from cnpguard.operators.snapshots import latest_snapshot
from cnpguard.plans import label_jobs, payment_jobs


def _at(*parts):
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


def test_review_reports_sum_to_one(spark, sf001):
    out = label_jobs.value_distribution(spark, sf001)
    sums = {r["report"]: r["s"] for r in out.groupBy("report").agg(F.sum("share").alias("s")).collect()}
    assert {"proxy", "anonymiser"} <= set(sums)
    assert all(abs(s - 1) < 1e-9 for s in sums.values())


def test_maturity_counts_chargebacks_strictly_inside_the_horizon(spark):
    paid = _at(2023, 5, 31, 12)
    current = spark.createDataFrame(
        [(True, "MERCHANT", paid, Decimal(200)), (True, "MERCHANT", _at(2023, 5, 1), None),
         (False, "MERCHANT", paid, Decimal(9)), (True, "MERCHANT", _at(2023, 6, 1), None)],
        "is_gpv boolean, party_type string, ts timestamp, amount decimal(18,2)")
    rows = [(f"c{days}", paid + dt.timedelta(days=days), paid, -1000, paid) for days in (0, 30, 59)]
    rows.append(("c0", paid, paid, -500, paid - dt.timedelta(days=1)))  # an older version of c0
    cbs = spark.createDataFrame(
        rows, "chargeback_id string, ts timestamp, original_txn_ts timestamp, amount_minor long, updated_ts timestamp"
    ).withColumn("charge_type", F.lit("CHARGEBACKS"))
    out = {(str(r["month"]), r["horizon_days"]): r for r in lab.chargeback_maturity(current, cbs, DEFAULT).collect()}
    assert len(out) == 2 * len(DEFAULT.maturity_days)
    may30, may60 = out["2023-05-01", 30], out["2023-05-01", 60]
    assert (may30["cb_count"], may30["cb_amount"], may30["cb_rate_pct"], may30["complete"]) == (1, 10, 5.0, True)
    assert (may60["cb_count"], may60["complete"]) == (3, True)
    assert not out["2023-05-01", 90]["complete"]
    june = out["2023-06-01", 30]
    assert (june["gpv_amount"], june["cb_count"], june["cb_rate_pct"], june["complete"]) == (0, 0, None, True)


def test_merchants_are_linked_over_both_kinds_of_key(spark):
    banks = spark.createDataFrame([("b", "f1"), ("c", "f1"), ("c", "f1"), ("x", None), ("y", None), ("z", "f2")], "m string, k string")
    shoppers = spark.createDataFrame([("c", "s1"), ("a", "s1"), ("z", "s2")], "m string, k string")
    links = mer.shared_key_links(banks, "m", "k").unionByName(mer.shared_key_links(shoppers, "m", "k"))
    disabled = spark.createDataFrame([("c",), ("z",)], "merchant_id string")
    out = {tuple(r) for r in mer.merchant_groups(connected_components(links), disabled).collect()}
    assert out == {("a", "a", 3, 1, False), ("b", "a", 3, 1, False), ("c", "a", 3, 1, True)}


def test_linked_merchants_share_no_key_across_groups(spark, sf001):
    groups = label_jobs.linked_merchants(spark, sf001).cache()
    assert groups.count() == groups.select("merchant_id").distinct().count() > 0
    assert groups.where("group_merchants < 2 OR disabled_merchants > group_merchants OR group_id > merchant_id").count() == 0
    held = payment_jobs.merchant_bank_accounts(spark, sf001).where("fingerprint IS NOT NULL").join(groups, "merchant_id", "left")
    apart = held.groupBy("fingerprint").agg(
        F.count_distinct("merchant_id").alias("m"), F.count_distinct("group_id").alias("g")).where("m > 1 AND g != 1")
    assert apart.count() == 0
    groups.unpersist()


def test_thresholds_equal_the_single_threshold_metrics(spark):
    rows = [(i, f"m{i * 7 % 23}", Decimal(i % 13) if i % 5 else None, int(i % 11 == 0), i % 100 / 100.0) for i in range(700)]
    rows += [(1000, "top", Decimal(3), 0, 1.0), (1001, "thirds", Decimal(3), 1, 1 / 3)]
    scored = spark.createDataFrame(rows, "txn_id long, merchant_id string, amount decimal(18,2), class int, probability double").cache()
    out = {r["threshold_pct"]: r for r in met.threshold_tradeoff(scored).collect()}
    assert sorted(out) == list(range(100))
    for t in (0, 7, 29, 33, 50, 99):
        flagged = scored.withColumn("flag", F.col("probability") > F.lit(t / 100))
        for kind, metric in (("txn", met.txn_metrics), ("merchant", met.merchant_metrics), ("amount", met.amount_metrics)):
            want = metric(flagged).first()
            for name in ("queue_rate", "precision", "recall"):
                got = out[t][f"{kind}_{name}"]
                assert got == want[name] or abs(got - want[name]) < 1e-12, (t, kind, name)
    scored.unpersist()


def test_side_report_measures_each_side_alone(spark):
    rows = [("train", 1, 0.9), ("train", 0, 0.1), ("test", 1, 0.4), ("test", 0, 0.6), ("test", 0, 0.1)]
    scored = spark.createDataFrame(rows, "side string, class int, probability double").withColumn("flag", F.col("probability") > 0.5)
    train, test = met.side_report(scored).collect()
    assert tuple(train) == ("train", 2, 1, 1.0, 1.0, 1.0, 1.0, 1.0)
    assert tuple(test)[:3] == ("test", 3, 1)
    assert (test["precision"], test["recall"], test["f1"], test["auc"]) == (0.0, 0.0, None, 0.5)


def test_payment_attributes_equal_the_single_reports(spark, sf001):
    out = payment_jobs.payment_attributes(spark, sf001)
    parts = payment_jobs.payment_source_class(spark, sf001).drop("source_package").join(
        payment_jobs.payment_channel_flags(spark, sf001), "txn_id").join(
        payment_jobs.elapsed_day_features(spark, sf001).drop("merchant_id").fillna(0.0, ["days_since_created"]), "txn_id")
    want = parts.select(*out.columns)
    assert out.count() == want.count() > 0
    assert out.exceptAll(want).count() == 0


def test_latest_snapshot_reads_only_the_newest_partition(spark, tmp_path):
    path = str(tmp_path / "snapshots")
    spark.range(30).selectExpr("id", "date_add(DATE'2023-01-01', CAST(id % 3 AS int)) AS snap_date").write.partitionBy("snap_date").parquet(path)
    newest = latest_snapshot(spark.read.parquet(path))
    assert {r["id"] % 3 for r in newest.collect()} == {2}
    scan = newest._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(snap_date" in scan and "subquery" in scan.lower()
