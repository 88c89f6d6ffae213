"""Near-duplicate texts and vectors against comparing all pairs."""

import random
import re

import numpy as np

from cnpguard.llm.embedding_duplicates import near_duplicate_vectors
from cnpguard.llm.ngram_jaccard import keep_one_per_group, near_duplicates

DOCS = "doc_id long, text string, n_shingles string, component_id string"


def components(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def shingles(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def texts(seed=4):
    """Made-up documents: chains of edits, copies, a passage that all share, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(3))
    passage = [word() for _ in range(60)]
    rows = []
    for _ in range(25):
        words = [word() for _ in range(rng.choice([3, 5, 30, 200]))] + passage * rng.randrange(2)
        for _ in range(rng.choice([1, 2, 8])):
            rows.append(" ".join(words))
            for _ in range(rng.choice([0, 1, max(1, len(words) // 60)])):
                words[rng.randrange(len(words))] = word()
            words = words[:len(words) - rng.randrange(2)] or words
    rows += [" ".join(passage)] * 30 + ["A b", "a B ", "a b c", None, "", " \n", "É x", "é x"]
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_text_groups_equal_all_pairs(spark):
    rows = texts()
    sets = {i: shingles(t) for i, t in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    linked = [(a, b) for a, b in linked if sets[b]]
    want = components(sets, linked)
    docs = spark.createDataFrame([(i, t, "", "") for i, t in rows], DOCS).repartition(4)
    got = near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == [(i, len(sets[i]), want[i]) for i in sorted(sets)]
    assert len(set(want.values())) < len(rows) - 60
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_repeated_and_missing_ids_and_no_rows(spark):
    a, b = "one two three four five six", "seven eight nine ten eleven twelve"
    rows = [(3, a, "", ""), (3, b, "", ""), (5, a, "", ""), (6, b, "", ""), (6, b, "", ""), (None, a, "", ""), (None, None, "", "")]
    docs = spark.createDataFrame(rows, DOCS)
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(docs).collect())
    assert got == [(0, 0), (0, 0), (3, 3), (3, 3), (5, 3), (6, 3), (6, 3)]
    kept = sorted((r.doc_id or 0, r.text or "") for r in keep_one_per_group(docs).collect())
    assert kept == [(0, ""), (0, a), (3, a), (3, b)]  # different texts of one id both stay
    assert near_duplicates(docs.limit(0)).count() == 0


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(60, 24))
    near = np.concatenate([base[:20] + rng.normal(scale=s, size=(20, 24)) for s in (0.05, 0.1, 0.15, 0.2)])
    hot = base[:1] + rng.normal(scale=0.02, size=(1500, 24))  # more than one block
    vectors = [v.tolist() for v in np.concatenate([base, near, base[:10], hot]).astype(np.float32)]
    labels = [i % 20 % 3 for i in range(len(vectors) - 1500)] + [0] * 1500
    odd = [(None, 1), ([0.0] * 24, 1), ([float("nan")] * 24, 1), ([None] * 24, 1), ([], 1), ([1.0, 2.0], 1), ([2.0, 4.0], 1), (vectors[0], None)]
    rows = [(i, v, la, "") for i, (v, la) in enumerate([*zip(vectors, labels, strict=True), *odd])]
    got = {r.vec_id: r for r in near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, n_links string")).collect()}
    assert len(got) == len(rows)
    x = np.array(vectors, dtype=np.float64)
    x /= np.linalg.norm(x, axis=1)[:, None]
    close = (x @ x.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels)[None, :])
    np.fill_diagonal(close, False)
    links = [got[i].n_links for i in range(len(vectors))]
    assert sum(links) >= 0.99 * close.sum() and (np.array(links) <= close.sum(axis=1)).all()
    want = components(range(len(vectors)), [(0, int(j)) for j in np.flatnonzero(close[0])] + list(zip(*map(np.ndarray.tolist, np.nonzero(np.triu(close[:150, :150]))))))
    same = sum(got[i].component_id == want[i] for i in want)
    assert same >= 0.99 * len(want)
    for i in range(len(vectors), len(rows)):
        linked = rows[i][1] in ([1.0, 2.0], [2.0, 4.0])
        assert got[i].n_links == int(linked) and got[i].component_id == (len(vectors) + 5 if linked else i)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
