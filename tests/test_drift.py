"""Feature drift against a plain-Python version."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from cnpguard.plans import model_jobs, payment_jobs


def plain_psi(base, current):
    known = sorted(v for v in base if v is not None)
    edges = {known[math.ceil(i * len(known) / 10) - 1] for i in range(1, 10)} if known else set()
    p, q = (Counter(None if v is None else sum(e < v for e in edges) for v in side) for side in (base, current))
    if not base or not current:
        return None
    total = 0.0
    for b in p.keys() | q.keys():
        x, y = p[b] / len(base) or 1e-4, q[b] / len(current) or 1e-4
        total += (y - x) * math.log(y / x)
    return total


def test_drift_of_the_model_features(spark, sf001):
    got = {r["feature"]: r["psi"] for r in model_jobs.feature_drift(spark, sf001).collect()}
    assert all(v >= 0 for v in got.values())
    late = F.col("ts") >= "2023-07-01"
    gpv = payment_jobs.lifetime_gpv(spark, sf001)
    merchants = model_jobs.merchant_feature_table(spark, sf001)
    per_payment = gpv.join(merchants, "merchant_id", "left")
    for name in ("lifetime_gpv_amount", "lifetime_gpv_count", "email_age", "tier_seed", "routing_risk"):
        sides = [[None if r[0] is None else float(r[0]) for r in per_payment.where(s).select(name).collect()] for s in (~late, late)]
        assert got[name] == pytest.approx(plain_psi(*sides), abs=1e-9), name
