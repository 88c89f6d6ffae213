import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cnpguard.llm import centroid_clusters as cc
from tests.conftest import data_root


def plain_clusters(rows, size=64, k=8, rounds=10):
    kept = [(i, [math.floor(1024 * float(x)) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    by_hash = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    centroids = [list(v) for _, v in by_hash[:k]]

    def assign():
        out = []
        for i, v in kept:
            out.append((i, *min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)), v))
        return out

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            own = [v for _, _, c, v in found if c == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    return {i: (c, d) for i, d, c, _ in assign()}, centroids


def test_clusters_of_a_table_equal_a_plain_version(spark):
    folder = f"{data_root()}/sf0.001"
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    expected, centroids = plain_clusters(rows)
    got = cc.embedding_clusters(spark, folder).collect()
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in got} == expected
    total = sum(d for _, d in expected.values())
    for r in got:
        assert r["inertia"] == total
        assert r["cluster_inertia"] == sum(d for c, d in expected.values() if c == r["cluster"])
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()


def test_odd_vectors_are_left_out(spark):
    odd = [(1, [0.5, -0.001]), (1, [0.5, -0.001]), (2, None), (3, [1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]),
           (6, [None, 1.0]), (7, [1e30, -1e30]), (None, [0.25, 0.0]), (8, [])]
    df = spark.createDataFrame(odd, "vec_id long, embedding array<float>").withColumn("cluster", F.lit("clash"))
    out, centroids = cc.cluster_vectors(df, size=2, clusters=3)
    assert sorted(r["vec_id"] or 0 for r in out.collect()) == [0, 1, 1, 7]
    assert len(centroids) == 3
    assert cc.cluster_vectors(df.where("vec_id = 2"), size=2)[0].count() == 0
    one, _ = cc.cluster_vectors(df.where("vec_id = 1"), size=2)
    assert {(r["cluster"], r["distance"]) for r in one.collect()} == {(0, 0)}


@pytest.mark.parametrize("spread", [1, 1_000, 1 << 26])
def test_bounds_never_exceed_distances_and_spare_some(spread):
    rng = np.random.default_rng(5)
    middles = rng.integers(-spread, spread + 1, (8, 6))
    points = middles[rng.integers(0, 8, 4000)] + rng.integers(-spread // 50 - 1, spread // 50 + 2, (4000, 6))
    nearest = cc.Nearest(middles, cc.spread_out(points[:256], 6))
    to_pivots = cc.squared_distances(points, nearest.pivots)
    exact = cc.squared_distances(points, middles)
    assert (nearest.lower_bounds(to_pivots) <= exact).all()
    cluster, best, checked = nearest.assign(points, to_pivots)
    assert (cluster == exact.argmin(axis=1)).all() and (best == exact.min(axis=1)).all()
    assert spread == 1 or checked < 0.6 * exact.size
