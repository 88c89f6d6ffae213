import random

from cnpguard.operators.graph import connected_components


def smallest_reachable(edges):
    """Component labels by repeated relaxation in plain Python."""
    label = {n: n for e in edges for n in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    rng.shuffle(edges)
    noise = [(None, 3), (500, 500), edges[0], edges[0][::-1]]
    out = connected_components(spark.createDataFrame(edges + noise, "a long, b long"))
    want = smallest_reachable([e for e in edges if e[0] != e[1]])
    assert {r.node: r.component for r in out.collect()} == want
    assert out.count() == len(want)


def test_components_of_text_keys_and_of_no_edges(spark):
    out = connected_components(spark.createDataFrame([("c", "b"), ("a", "c"), ("x", "y")], "l string, r string"))
    assert {tuple(r) for r in out.collect()} == {("a", "a"), ("b", "a"), ("c", "a"), ("x", "x"), ("y", "x")}
    assert connected_components(spark.createDataFrame([], "l string, r string")).count() == 0
