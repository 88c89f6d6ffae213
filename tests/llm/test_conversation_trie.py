import hashlib
import random

from pyspark.sql import functions as F

from cnpguard.llm.conversation_trie import prefix_trie


def plain_trie(paths):
    """Nodes from the sequences of (role, text) of each conversation."""
    members = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append(c)
    out = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(own) if len(paths[c]) == len(node))
        out.add((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in members) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return out


def rows_of(df):
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return [tuple(r) for r in df.select(*columns).collect()]


def test_trie_equals_a_plain_version(spark):
    rng = random.Random(4)
    paths = {}
    for c in range(1, 160):
        start = list(paths[rng.choice(list(paths))]) if paths and rng.random() < 0.7 else []
        start = start[:rng.randint(0, len(start))]
        # Made-up turns; some conversations are much longer than others.
        paths[c * 37] = start + [(rng.choice(["user", "bot"]), "é" * rng.randint(0, 3)) for _ in range(rng.choice([0, 1, 3, 30]))]
    turns = [(c, t, r, x, "other") for c, path in paths.items() for t, (r, x) in enumerate(path)]
    rng.shuffle(turns)
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in paths], "conv_id long")
    got = rows_of(prefix_trie(df, ids))
    assert len(got) == len(set(got))
    assert set(got) == plain_trie(paths)


def test_nulls_repeats_and_empty_tables(spark):
    schema = "conv_id long, turn int, role string, text string"
    # Made-up turns: a null turn number comes first, a null text equals an empty one, one turn is repeated.
    rows = [(1, 0, "user", "a"), (1, None, None, "first"), (2, 5, "", "first"), (2, 6, "user", "a"), (2, 6, "user", "a"),
            (3, 1, "user", None), (4, 1, "user", ""), (None, 1, "user", "lost")]
    df = spark.createDataFrame(rows, schema)
    paths = {1: [("", "first"), ("user", "a")], 2: [("", "first"), ("user", "a"), ("user", "a")], 3: [("user", "")], 4: [("user", "")]}
    assert set(rows_of(prefix_trie(df))) == plain_trie(paths)
    none = spark.createDataFrame([], schema)
    assert rows_of(prefix_trie(none)) == []
    only_ids = spark.createDataFrame([(9,), (9,), (4,)], "conv_id long")
    assert set(rows_of(prefix_trie(none, only_ids))) == plain_trie({4: [], 9: []})


def test_many_conversations_ending_at_one_node(spark):
    ids = spark.range(5000).select(F.col("id").alias("conv_id"))
    turns = ids.select("conv_id", F.lit(1).alias("turn"), F.lit("user").alias("role"), F.lit("hello").alias("text"))
    root, leaf = sorted(rows_of(prefix_trie(turns)), key=lambda r: r[1])
    assert root[3:7] == (5000, 1, 1, 4999 * 5)
    assert leaf == (0, 1, 0, 5000, 0, 1, 4999 * 5, hashlib.sha256(",".join(map(str, range(5000))).encode()).hexdigest())
