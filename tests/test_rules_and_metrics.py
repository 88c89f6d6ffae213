"""Rates, buckets, list parsing, label rules and evaluation metrics on hand-built rows."""

import datetime as dt
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cnpguard.config import DEFAULT
from cnpguard.functions.text import list_pair
from cnpguard.operators import features as feat
from cnpguard.operators import labels as lab
from cnpguard.operators import metrics as met

UTC = dt.timezone.utc


def close(a, b):
    return a is not None and abs(a - float(b)) < 1e-12


def test_decline_and_chargeback_rates(spark):
    rows = [
        (1, 0, 0, 0, 0, 0, 0),
        (2, 25, 1, 75, 3, 0, 0),
        (3, 25, 1, 0, 0, 0, 0),
        (4, 0, 0, 0, 0, 10, 1),
    ]
    df = spark.createDataFrame(rows, "txn_id long, d long, dc long, g long, gc long, cb long, cbc long")
    cols = {"txn_id": F.col("txn_id")}
    for x in ["lifetime", "1d", "3d", "7d", "14d"]:
        cols[f"decline_amount_{x}"] = F.col("d")
        cols[f"decline_count_{x}"] = F.col("dc")
    for x in ["1d", "3d", "7d", "14d"]:
        cols[f"gpv_amount_{x}"] = F.col("g")
        cols[f"gpv_count_{x}"] = F.col("gc")
        cols[f"cb_amount_{x}"] = F.col("cb")
        cols[f"cb_count_{x}"] = F.col("cbc")
    cols["lifetime_gpv_amount"] = F.col("g")
    cols["lifetime_gpv_count"] = F.col("gc")
    out = {r["txn_id"]: r for r in feat.history_rate_features(
        df.select(*[c.alias(k) for k, c in cols.items()]), DEFAULT).collect()}
    assert out[1]["decline_rate_amount_lifetime"] == 0.0
    assert out[2]["decline_rate_amount_1d"] == 25.0
    assert out[3]["decline_rate_amount_1d"] == 100.0
    assert out[4]["cb_rate_amount_1d"] is None
    assert out[1]["cb_rate_amount_1d"] == 0.0


@pytest.mark.parametrize("text,empty_missing,expect", [
    ('["desktop", "tablet"]', False, ("desktop", "tablet", "0")),
    ('["desktop"]', False, ("desktop", "desktop", "1")),
    ('[null, "tablet"]', False, ("unknown", "tablet", "0")),
    ("[null]", False, ("unknown", "unknown", "unknown")),
    (None, False, ("unknown", "unknown", "unknown")),
    ("[]", False, ("", "", "1")),
    ("[]", True, ("unknown", "unknown", "unknown")),
])
def test_list_pairs(spark, text, empty_missing, expect):
    df = spark.createDataFrame([(text,)], "v string")
    a, b, m = list_pair(F.col("v"), empty_missing)
    assert tuple(df.select(a, b, m).first()) == expect


LABEL_CASES = [
    # terminated, cb amount/count, loss amount/count, declines, closure, label, class
    (True, 200, 2, 100, 1, 0, None, "Fraud_1", 1),
    (True, 200, 5, 40, 1, 0, None, "Fraud_1", 0),
    (True, 100, 1, 100, 1, 0, None, "Fraud_2", 1),
    (True, 200, 2, 0, 0, 0, None, "High_risk_0", 0),
    (False, 200, 2, 100, 1, 0, None, "High_risk_1", 0),
    (False, 200, 2, 0, 0, 0, None, "High_risk_2", 0),
    (False, 50, 1, 50, 1, 0, None, "High_risk_4", 0),
    (True, 0, 0, 0, 0, 0, "fraud", "FRAUD", 1),
    (True, 0, 0, 0, 0, 11, None, "botattack", 0),
    (True, 0, 0, 0, 0, 11, "fraud", "botattack", 1),
    (True, 0, 0, 0, 0, 11, "churned", "not_fraud", 0),
    (True, 0, 0, 0, 0, 10, None, "not_fraud", 0),
    (False, 0, 0, 0, 0, 0, "fraud", "not_fraud", 0),
]


def test_label_rules_and_class(spark):
    gpv = []
    cbs, losses, declines, closures = [], [], [], []
    for i, (term, cba, cbc, la, lc, dec, closure, _, _) in enumerate(LABEL_CASES):
        m = f"m{i}"
        gpv.append((m, Decimal(1000), 10, "Merchant Terminated" if term else "Merchant Active"))
        if cbc:
            cbs.append((m, Decimal(cba), cbc))
        if lc:
            losses.append((m, Decimal(la), lc))
        if dec:
            declines.append((m, Decimal(dec), dec))
        reason = {"churned": "CHURNED", "fraud": "TERMINATED"}.get(closure)
        details = "Closed for FRAUD" if closure == "fraud" else None
        closures.append((m, reason, details))
    g = spark.createDataFrame(gpv, "merchant_id string, gpv_amount decimal(28,2), gpv_count long, status string")
    c = spark.createDataFrame(cbs, "merchant_id string, cb_amount decimal(28,2), cb_count long")
    lo = spark.createDataFrame(losses, "merchant_id string, loss_amount decimal(28,2), loss_count long")
    d = spark.createDataFrame(declines, "merchant_id string, decline_amount decimal(28,2), decline_count long")
    cl = spark.createDataFrame(closures, "merchant_id string, closing_reason string, closing_details string")
    rates = lab.merchant_risk_rates(g, c, lo, d, cl)
    labels = {r["merchant_id"]: r["label"] for r in lab.merchant_labels(rates, DEFAULT.label_rules).collect()}
    spine = spark.createDataFrame(
        [(f"m{i}", i, dt.datetime(2023, 2, 1, tzinfo=UTC), Decimal(1)) for i in range(len(LABEL_CASES))]
        + [("nobody", 99, dt.datetime(2023, 2, 1, tzinfo=UTC), Decimal(1))],
        "merchant_id string, txn_id long, ts timestamp, amount decimal(18,2)",
    )
    classes = {r["merchant_id"]: (r["label"], r["class"])
               for r in lab.payment_targets(spine, rates, DEFAULT.label_rules).collect()}
    for i, case in enumerate(LABEL_CASES):
        assert labels[f"m{i}"] == case[7], (i, case)
        assert classes[f"m{i}"] == (case[7], case[8]), (i, case)
    assert classes["nobody"] == (None, 0)


SCORED = [
    ("A", 1, "2024-01-05", 100, 1, 0.2),
    ("A", 2, "2024-01-20", 200, 1, 0.9),
    ("A", 3, "2024-02-03", 300, 1, 0.4),
    ("B", 4, "2024-01-10", 50, 0, 0.7),
    ("C", 5, "2024-02-10", 150, 1, 0.5),
    ("D", 6, "2024-02-11", 200, 0, 0.1),
]


@pytest.fixture()
def scored(spark):
    rows = [(m, t, dt.datetime.fromisoformat(d).replace(tzinfo=UTC), Decimal(a), c, p, p > 0.5)
            for m, t, d, a, c, p in SCORED]
    return spark.createDataFrame(rows, "merchant_id string, txn_id long, ts timestamp, amount decimal(18,2), "
                                       "class int, probability double, flag boolean")


def test_metrics_on_fixed_scores(scored):
    c = met.classification_metrics(scored).first()
    assert close(c["accuracy"], Fraction(2, 6)) and close(c["f1"], Fraction(1, 3))
    assert close(met.roc_auc(scored).first()["auc"], Fraction(5, 8))
    t = met.txn_metrics(scored).first()
    assert (close(t["queue_rate"], Fraction(2, 6)), close(t["precision"], Fraction(1, 2)),
            close(t["recall"], Fraction(1, 4))) == (True, True, True)
    m = met.merchant_metrics(scored).first()
    assert close(m["queue_rate"], 0.5) and close(m["precision"], 0.5) and close(m["recall"], 0.5)
    a = met.amount_metrics(scored).first()
    assert close(a["queue_rate"], Fraction(650, 1000)) and close(a["precision"], Fraction(600, 650))
    assert close(a["recall"], Fraction(600, 750))
    p = met.post_flag_amount_metrics(scored).first()
    assert close(p["queue_rate"], Fraction(550, 1000)) and close(p["precision"], Fraction(500, 550))
    assert close(p["recall"], Fraction(500, 750))
    months = {r["month"].month: r for r in met.monthly_metrics(scored).collect()}
    jan, feb = months[1], months[2]
    assert close(jan["merchant_queue_pct"], 100) and close(jan["merchant_precision_pct"], 50)
    assert close(jan["merchant_recall_pct"], 100)
    assert close(jan["amount_queue_pct"], Fraction(25000, 350)) and close(jan["amount_precision_pct"], 80)
    assert close(feb["merchant_queue_pct"], Fraction(100, 3)) and close(feb["merchant_recall_pct"], 50)
    assert close(feb["amount_queue_pct"], Fraction(30000, 650))
    assert close(feb["amount_recall_pct"], Fraction(30000, 450))
    ff = sorted(r["txn_id"] for r in met.first_flag_payments(scored).collect())
    assert ff == [2, 3, 4]


def test_metric_ranges_equal_a_plain_bootstrap(spark):
    rng = np.random.default_rng(6)
    rows = [(f"m{m}", 100 * m + i, dt.datetime(2024, 1, 1 + int(rng.integers(28)), int(rng.integers(24)), tzinfo=UTC),
             Decimal(int(rng.integers(1, 10_000))) / 100 if i else None, int(m % 5 == 0), p, p > 0.5)
            for m in range(200) for i in range(1 + m % 7) for p in [float(rng.random() * (0.9 if m % 5 else 1.2)) ** 2]]
    table = spark.createDataFrame(rows, "merchant_id string, txn_id long, ts timestamp, amount decimal(18,2), class int, "
                                        "probability double, flag boolean")
    got = {r["metric"]: r for r in met.metric_intervals(table.repartition(3)).collect()}
    parts = {"txn": met.txn_metrics, "merchant": met.merchant_metrics, "amount": met.amount_metrics,
             "post_flag_amount": met.post_flag_amount_metrics}
    for name, metric in parts.items():
        row = metric(table).first()
        for rate in ("queue_rate", "precision", "recall"):
            assert got[f"{name}_{rate}"]["value"] == pytest.approx(row[rate], abs=1e-12)
    own = [[r for r in rows if r[0] == f"m{m}"] for m in range(200)]
    sums = np.array([(len(o), sum(r[6] for r in o), sum(r[6] and r[4] for r in o), sum(r[4] for r in o)) for o in own], dtype=float)
    drawn = sums[rng.integers(0, 200, (4000, 200))].sum(axis=1)
    plain = {"queue_rate": drawn[:, 1] / drawn[:, 0], "precision": drawn[:, 2] / drawn[:, 1], "recall": drawn[:, 2] / drawn[:, 3]}
    for rate, values in plain.items():
        r = got[f"txn_{rate}"]
        assert np.percentile(values, 0.5) <= r["lower"] <= np.percentile(values, 5)
        assert np.percentile(values, 95) <= r["upper"] <= np.percentile(values, 99.5)
    unflagged = {r["metric"]: r for r in met.metric_intervals(table.withColumn("flag", F.lit(False)), repeats=20).collect()}
    assert unflagged["txn_precision"][1:] == (None, None, None) and unflagged["amount_recall"][1:] == (0.0, 0.0, 0.0)
