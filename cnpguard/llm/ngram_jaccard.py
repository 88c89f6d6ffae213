"""Near-duplicate texts by an exact Jaccard join on word shingles.

The join is a sparse matrix product of documents by shingles, worked off in column blocks
from rare shingles to common ones, with bounds that follow from the set sizes:

1. Two sets this similar share one of their rarest shingles, so only that block of each
   document (about a fifth of it) is multiplied first. How common a shingle is comes from
   a hashed count over the whole corpus of fixed size.
2. Overlap counts in that block bound the overlap in all blocks. Pairs that can't reach
   the threshold any more are discarded.
3. The remaining pairs are multiplied over all columns, which gives their exact overlap.

Groups of copies never become all their pairs. Equal sets are one row from the start.
Then every document is compared with a leader, the least altered one of those it shares rare
shingles with. Only pairs that these links leave in different components are compared after that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cnpguard.llm.text_batches import split_words, text_slices
from cnpguard.operators.graph import connected_components
from cnpguard.sources.tables import read_table, scratch_tables, write_and_reload

WIDTH = 5
PERCENT = 80  # least similarity: 100 * intersection >= PERCENT * union

SLOTS = 1 << 20  # counters of the shingle frequency sketch: 4 MB, whatever the corpus
SLOT_BLOCK = 1 << 12
CANDIDATE_BITS = 1 << 26  # bits of the set of candidate ids: 8 MB, whatever the corpus


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values (the finalising steps of a common integer hash)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(texts: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the word shingles of all texts, and where those of each text start and end.

    A-Z count as lower case. A text with fewer words than ``width`` is one shingle, a text
    without words has none.
    """
    rows, codes, vocabulary = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    words = pd.util.hash_array(vocabulary.to_numpy(zero_copy_only=False), categorize=False)[codes]
    length = np.bincount(rows, minlength=len(texts))
    first = np.cumsum(length) - length
    count = np.where(length >= width, length - width + 1, np.minimum(length, 1))
    bounds = np.concatenate([[0], np.cumsum(count)])
    at = np.repeat(first - bounds[:-1], count) + np.arange(bounds[-1])
    size = np.repeat(np.minimum(length, width), count)
    hashes = size.astype(np.uint64)
    for k in range(width):
        inside = size > k
        step = _mix(hashes ^ words[np.minimum(at + k, len(words) - 1)]) if len(words) else hashes
        hashes = np.where(inside, step, hashes)
    return hashes, bounds


def shingle_frequencies(docs: DataFrame) -> np.ndarray:
    """How often the shingles of each sketch slot occur in the corpus; its size is fixed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for _, texts in text_slices(batch, batch.column("text")):
                counts += np.bincount(shingle_hashes(texts)[0] % np.uint64(SLOTS), minlength=SLOTS)
        counts = np.minimum(counts, np.iinfo(np.int32).max).astype(np.int32).reshape(-1, SLOT_BLOCK)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(counts)), pa.int32()), pa.array([c.tobytes() for c in counts], pa.binary())],
            names=["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums.keys(), pa.int32()), pa.array([c.tobytes() for c in sums.values()], pa.binary())],
            names=["block", "counts"])

    schema = "block int, counts binary"
    totals = docs.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema)
    blocks = {r["block"]: np.frombuffer(r["counts"], np.int64) for r in totals.collect()}
    empty = np.zeros(SLOT_BLOCK, np.int64)
    return np.concatenate([blocks.get(b, empty) for b in range(SLOTS // SLOT_BLOCK)])


def rare_shingles(docs: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """Per document: the size of its shingle set, a 128-bit sum that equal sets share, and its rarest shingles.

    All documents rank shingles alike, by sketched frequency and then by hash. A partner
    holds at least PERCENT of the set, so it has one of the first n - ceil(PERCENT * n) + 1.
    ``last`` is the rank of the last of these.
    """
    shared = docs.sparkSession.sparkContext.broadcast(np.minimum(frequencies, np.iinfo(np.int32).max).astype(np.uint32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, batch.column("text")):
                hashes, bounds = shingle_hashes(texts)
                sizes, sums, others, last, rare = [], [], [], [], []
                for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                    own = np.unique(hashes[a:b])
                    n = len(own)
                    rank = shared.value[own % np.uint64(SLOTS)].astype(np.uint64) << np.uint64(32) | own >> np.uint64(32)
                    sizes.append(n)
                    sums.append(own.sum().view(np.int64) if n else 0)
                    others.append(_mix(own).sum().view(np.int64) if n else 0)
                    block = np.argsort(rank, kind="stable")[:n + PERCENT * -n // 100 + 1]
                    last.append(int(rank[block[-1]]) if n else 0)
                    rare.append(own[block].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()),
                     pa.array(others, pa.int64()), pa.array(last, pa.int64()), pa.array(rare, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "sum_a", "sum_b", "last", "rare"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, sum_a long, sum_b long, last long, rare array<long>")


def _may_link(a: str, b: str, shared_a: str, shared_b: str) -> F.Column:
    """Whether the sets ``a`` and ``b`` can still reach the threshold.

    ``shared_a`` and ``shared_b`` say how many of each one's rare shingles the other may hold.
    The set whose rare block ends first has all its other rare shingles to itself.
    """
    def reach(own: str, shared: str) -> F.Column:
        return F.ceil(F.col(f"{own}.n") * PERCENT / 100) - 1 + F.col(shared)

    n_a, n_b, last_a, last_b = (F.col(f"{s}.{c}") for c in ("n", "last") for s in (a, b))
    first = F.when(last_a < last_b, reach(a, shared_a)).when(last_a > last_b, reach(b, shared_b)).otherwise(
        F.greatest(reach(a, shared_a), reach(b, shared_b)))
    return (100 + PERCENT) * F.least(first, n_a, n_b) >= PERCENT * (n_a + n_b)


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Texts of the documents in ``ids``, and of a few others.

    A bit set of hashed ids with a fixed size picks them where they are read, so the
    rest of the corpus is not moved.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(CANDIDATE_BITS))
    maps = ids.select((place + 1).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect()
    bits = np.zeros(CANDIDATE_BITS // 8, dtype=np.uint8)
    for r in maps:  # these functions count places and buckets from 1
        own = np.frombuffer(r["bits"], np.uint8)
        bits[(r["bucket"] - 1) * 4096:(r["bucket"] - 1) * 4096 + len(own)] |= own
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            chosen = pa.array(shared.value[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1)
            yield batch.select(["doc_id", "text"]).filter(chosen)

    rows = docs.where("doc_id IS NOT NULL").select("doc_id", "text", place.alias("place"))
    return rows.mapInArrow(run, "doc_id long, text string")


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Those pairs of texts whose exact overlap reaches the threshold."""
    for batch in batches:
        for part, texts in text_slices(batch, batch.column("text_a")):
            (own, at), (other, to) = shingle_hashes(texts), shingle_hashes(part.column("text_b"))
            linked = []
            for i in range(len(part)):
                x, y = np.unique(own[at[i]:at[i + 1]]), np.unique(other[to[i]:to[i + 1]])
                overlap = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(overlap > 0 and (100 + PERCENT) * overlap >= PERCENT * (len(x) + len(y)))
            yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _links(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose exact overlap reaches the threshold."""
    with scratch_tables(docs.sparkSession) as write:
        pairs = write(pairs.select("a", "b"), "jaccard_pairs")
        texts = write(_texts_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))), "jaccard_texts")
        both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
            texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        return write_and_reload(both.select("a", "b", "text_a", "text_b").mapInArrow(_linked, "a long, b long"), "jaccard_links")


def _pairs_with_leaders(entries: DataFrame) -> DataFrame:
    """Every document with the leader that it shares most rare shingles with: columns a and b.

    A shingle's leader is the document with the smallest share of rare shingles of its own.
    """
    alone = 1 - (F.col("own.matched") + F.ceil(F.col("own.n") * PERCENT / 100)) / F.col("own.n")
    leaders = entries.groupBy("shingle").agg(F.min(F.struct(alone.alias("alone"), "own")).alias("first")).select(
        "shingle", F.col("first.own").alias("lead"))
    pairs = entries.join(leaders, "shingle").where(
        (F.col("own.doc") != F.col("lead.doc")) & _may_link("own", "lead", "own.matched", "lead.matched"))
    counted = pairs.groupBy("own", "lead").agg(F.count(F.lit(1)).alias("common"))
    return counted.where(_may_link("own", "lead", "common", "common")).groupBy(F.col("own.doc").alias("a")).agg(
        F.max_by("lead.doc", F.struct("common", -F.col("lead.doc"))).alias("b"))


def _pairs_apart(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """All pairs of documents in different groups that their rare shingles allow to link: columns a and b.

    The first shingle that two linked sets share comes early in both, because all later
    ones must make up the overlap. Only such places are joined, so a passage that many
    different texts hold, late in their order, doesn't pair them. The pairs found are then
    bounded by all rare shingles they share.
    """
    placed = entries.join(groups, F.col("own.doc") == F.col("node"), "left").select(
        "shingle", "own", (F.col("own.n") - F.col("place")).alias("rest"), F.coalesce("component", "own.doc").alias("group"))
    mixed = placed.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where(
        "low != high").select("shingle")
    placed = placed.join(mixed, "shingle")
    left, right = (placed.select("shingle", F.col("own").alias(s), F.col("group").alias(f"group_{s}"), F.col("rest").alias(f"rest_{s}"))
                   for s in "ab")
    early = (100 + PERCENT) * F.least("rest_a", "rest_b") >= PERCENT * (F.col("a.n") + F.col("b.n"))
    apart = left.join(right, "shingle").where(
        (F.col("a.doc") < F.col("b.doc")) & (F.col("group_a") != F.col("group_b")) & early
        & _may_link("a", "b", "a.matched", "b.matched")).select("a", "b").distinct()
    counted = apart.join(entries.select(F.col("own").alias("a"), "shingle"), "a").join(
        entries.select(F.col("own").alias("b"), "shingle"), ["b", "shingle"]).groupBy("a", "b").agg(F.count(F.lit(1)).alias("common"))
    return counted.where(_may_link("a", "b", "common", "common")).select(F.col("a.doc").alias("a"), F.col("b.doc").alias("b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of near-duplicate texts: (doc_id, n_shingles, component_id) for every row of ``docs``.

    ``docs`` has the columns doc_id and text; others are ignored. Null, empty and blank
    texts have no shingles and are groups of their own. Rows that repeat a doc_id are one
    node, which has the links of all its texts. Rows without a doc_id are counted but
    linked with nothing, and their component is null. An empty table gives no rows.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    same = ["n_shingles", "sum_a", "sum_b"]
    with scratch_tables(docs.sparkSession) as write:
        rare = write(rare_shingles(docs, shingle_frequencies(docs)), "rare_shingles")
        read = write_and_reload(rare.select("doc_id", *same), "shingle_sets")
        filled = read.where("n_shingles > 0 AND doc_id IS NOT NULL")
        classes = filled.groupBy(*same).agg(F.min("doc_id").alias("doc"))
        sets = rare.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(
            F.min("doc_id").alias("doc"), F.first("last").alias("last"), F.first("rare").alias("rare"))
        column = Window.partitionBy("shingle")
        shared = write(
            sets.select(F.posexplode("rare").alias("place", "shingle"), "doc", F.col("n_shingles").alias("n"), "last")
            .withColumn("rows", F.count(F.lit(1)).over(column)).where("rows > 1").drop("rows"), "shared_shingles")
        matched = shared.groupBy("doc", "n", "last").agg(F.count(F.lit(1)).alias("matched"))
        entries = write(shared.join(matched, ["doc", "n", "last"]).select(
            "shingle", "place", F.struct("doc", "n", "last", "matched").alias("own")), "shared_shingles")
        stars = _links(docs, _pairs_with_leaders(entries))
        links = stars.unionByName(_links(docs, _pairs_apart(entries, connected_components(stars, "jaccard_components"))))

    # Copies join the smallest document of their class.
    smallest = classes.select(*same, "doc")
    members = read.join(smallest, same, "left").select("doc_id", "n_shingles", "doc")
    repeated = filled.groupBy("doc_id").agg(F.count_distinct(*same).alias("sets")).where("sets > 1").select("doc_id")
    bridges = members.join(repeated, "doc_id", "left_semi").where("doc != doc_id").select(
        F.col("doc_id").alias("a"), F.col("doc").alias("b"))
    components = connected_components(links.unionByName(bridges), "jaccard_components")
    return members.join(components, F.col("doc") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc", "doc_id")).alias("component_id"))


def document_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(read_table(spark, source_dir, "documents"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, columns unchanged.

    Different texts that share an id are judged apart, and of rows equal in id and text one
    stays. Rows without an id are in no group and all stay.
    """
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", F.col("text").cast("string")))
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text")).where("doc_id IS NOT NULL").select(
        F.col("doc_id").alias("key"), "component_id")
    ids = docs.select(key.alias("key"), "doc_id").where("key IS NOT NULL").distinct()
    first = groups.distinct().join(ids, "key").groupBy("component_id").agg(F.min(F.struct("doc_id", "key")).alias("first"))
    # Most groups are single texts, so the rows to drop are the shorter list.
    dropped = groups.join(first, "component_id").where("key != first.key").select(F.col("key").alias("_key")).distinct()
    kept = docs.join(dropped, key == F.col("_key"), "left_anti").withColumn("_key", key)
    return kept.where("_key IS NOT NULL").dropDuplicates(["_key"]).unionByName(kept.where("_key IS NULL")).select(*docs.columns)
