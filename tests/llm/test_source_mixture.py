import random

from pyspark.sql import functions as F

from cnpguard.llm.source_mixture import copies, mix_documents, plan_mixture, source_targets

DOCS = "doc_id long, text string, source string, size string, copies string"
LABELS = "doc_id long, quality int, toxic int"


def water_level(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Targets by repeatedly resharing what full sources can't take."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, budget, open_ = {}, share * sum(sizes.values()), set(names)
    while open_:
        level = budget / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > most * sizes[s]}
        for s in full or open_:
            target[s] = most * sizes[s] if full else level * weight[s]
            budget -= target[s] if full else 0
        open_ -= full or open_
    return target


def documents(seed=1, n=900):
    rng = random.Random(seed)
    return [(i, " ".join(["w"] * rng.randrange(0, 40)), rng.choice(["a", "a", "a", "b", "c", "d", None]), "x", "y") for i in range(n)]


def test_targets_are_shared_by_weight_below_the_limit_of_each_source(spark):
    sizes = {"a": 1000, "b": 10, "c": 300, "ä": 5, None: 700}
    rows = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    got = {r.source: r.target for r in source_targets(rows).collect()}
    want = water_level(sizes)
    assert all(abs(got[s] - want[s]) < 1e-6 for s in sizes)


def test_each_source_comes_near_its_target_and_reruns_agree(spark):
    rows = documents() + [(5000, None, "a", "", ""), (5001, "", None, "", ""), (5001, "", None, "", "")]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (2, 0, 0), (None, 1, 1), (3, None, None)], LABELS)
    taken = [{r.doc_id: r.copies for r in copies(*plan_mixture(d, labels)).collect()} for d in (docs, docs.repartition(5))]
    assert taken[0] == taken[1]
    size = {i: len(t.split()) for i, t, *_ in rows if t}
    for source in ("a", "b", "c", "d", None):
        ids = [i for i, t, s, *_ in rows if s == source and t]
        total = sum(size[i] for i in ids)
        want = water_level({s: sum(size[i] for i, t, o, *_ in rows if o == s and t) for s in ("a", "b", "c", "d", None)})[source]
        got = sum(size[i] * taken[0][i] for i in ids)
        assert abs(got - want) <= max(size[i] for i in ids) and got <= 2 * total
        whole = int(want // total)
        assert {taken[0][i] for i in ids} <= {whole, whole + 1}  # complete epochs come first


def test_better_documents_are_sampled_more_often(spark):
    docs = spark.createDataFrame([(i, "one two three", "a", "", "") for i in range(3000)], DOCS)
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(3000)], LABELS)
    keyed, plan = plan_mixture(docs, labels)
    rows = copies(keyed, plan).groupBy((F.col("doc_id") % 2).alias("q")).agg(F.avg("copies").alias("c"))
    share = {r.q: r.c for r in rows.collect()}
    assert share[1] > share[0] + 0.2


def test_mixed_documents_keep_their_columns_and_an_empty_table_gives_none(spark):
    docs, labels = spark.createDataFrame(documents(n=50), DOCS), spark.createDataFrame([], LABELS)
    mixed = mix_documents(docs, labels)
    assert mixed.columns == docs.columns
    assert mixed.count() == copies(*plan_mixture(docs, labels)).agg(F.sum("copies")).first()[0]
    assert mix_documents(docs.limit(0), labels).count() == 0
