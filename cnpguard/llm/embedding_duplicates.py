"""Near-duplicate embeddings by cross-polytope hashing.

Every vector is rotated by fast Hadamard transforms with random signs, and the axis it
then lies closest to, taken over two rotations, names its bucket. Close vectors mostly
share a bucket; several tables and a second, next-best bucket in each make a miss
unlikely. Vectors that meet in a bucket are verified by their exact cosine, in blocks
with one matrix product each, so a bucket with very many vectors is spread over many
tasks and gives links per vector instead of a row per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cnpguard.operators.graph import connected_components
from cnpguard.sources.tables import read_table, write_and_reload

MIN_COSINE = 0.93
TABLES = 8
PROBES = 2
BLOCK_ROWS = 1000
SEED = 11


def hadamard(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row; the row length is a power of two."""
    width = 1
    while width < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, width)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), -1)
        width *= 2
    return x


def bucket_codes(vectors: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """Buckets of each vector, ``PROBES`` per table: the nearest one, then the next best."""
    n, dims = vectors.shape
    size = 1 << max(1, (dims - 1).bit_length())
    padded = np.zeros((n, size))
    padded[:, :dims] = vectors
    codes = np.empty((n, tables, PROBES), dtype=np.int64)
    row = np.arange(n)
    for t in range(tables):
        best, second, gap = [], [], []
        for half in range(2):
            signs = np.random.default_rng((SEED, t, half, size)).choice([-1.0, 1.0], (3, size))
            y = padded
            for s in signs:
                y = hadamard(y * s)
            strength = np.abs(y)
            top = np.argpartition(-strength, 1, axis=1)[:, :2]
            swap = strength[row, top[:, 0]] < strength[row, top[:, 1]]
            first, other = np.where(swap, top[:, 1], top[:, 0]), np.where(swap, top[:, 0], top[:, 1])
            best.append(2 * first + (y[row, first] > 0))
            second.append(2 * other + (y[row, other] > 0))
            gap.append(strength[row, first] - strength[row, other])
        closer = gap[0] < gap[1]
        probe = [np.where(closer, second[0], best[0]), np.where(closer, best[1], second[1])]
        base = ((t << 40) | size) << 20  # tables and vector sizes have separate buckets
        codes[:, t, 0] = base + best[0] * 2 * size + best[1]
        codes[:, t, 1] = base + probe[0] * 2 * size + probe[1]
    return codes.reshape(n, -1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def hashed_buckets(classes: DataFrame) -> DataFrame:
    """Adds ``codes``, the buckets of each row's ``embedding``."""
    schema = T.StructType([*classes.schema.fields, T.StructField("codes", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("embedding").offsets.to_numpy())
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                codes = bucket_codes(_matrix(part.column("embedding")).astype(np.float64))
                offsets = pa.array(np.arange(len(codes) + 1) * codes.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(offsets, pa.array(codes.ravel()))], names=schema.names)

    return classes.mapInArrow(run, schema)


def _sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal keys in sorted batches; a run may span batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        columns = np.stack([batch.column(k).to_numpy().astype(np.int64) for k in keys], axis=1)
        if not len(columns):
            continue
        starts = np.concatenate([[0], np.flatnonzero((columns[1:] != columns[:-1]).any(axis=1)) + 1, [len(columns)]])
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            key = columns[a].tolist()
            if held and key != last:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def block_links(group: pa.Table, min_cosine: float) -> list[tuple[int, int, int]]:
    """Links found in one pair of blocks: (node, smallest node it is connected to here, vectors linked).

    A pair of vectors may meet in several buckets. It counts in the first bucket they share.
    """
    x = _matrix(group["embedding"].combine_chunks()).astype(np.float64)
    x /= np.linalg.norm(x, axis=1)[:, None]
    nodes, copies, side = (group[c].to_numpy() for c in ("node", "copies", "side"))
    place, left, right = (group[c][0].as_py() for c in ("place", "left", "right"))
    close = np.triu(x @ x.T >= min_cosine, 1)
    if left != right:
        close &= side[:, None] != side[None, :]
    a, b = np.nonzero(close)
    if not len(a):
        return []
    codes = _matrix(group["codes"].combine_chunks())
    earlier = np.zeros(len(a), dtype=bool)
    for k in range(codes.shape[1]):  # codes that both have, in any probe position of a table, and that come before
        for m in range(k // PROBES * PROBES, k // PROBES * PROBES + PROBES):
            mine = codes[a, k]
            earlier |= (mine == codes[b, m]) & (mine < place)
    a, b = a[~earlier], b[~earlier]
    links = np.bincount(a, copies[b], len(x)) + np.bincount(b, copies[a], len(x))
    root = nodes.copy()
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        if (before == root).all():
            break
    found = np.flatnonzero(links)
    return list(zip(nodes[found].tolist(), root[found].tolist(), links[found].astype(int).tolist(), strict=True))


def _verified_links(hashed: DataFrame, min_cosine: float) -> DataFrame:
    """Rows (node, root, links) from all buckets with more than one vector."""
    rows = hashed.select("label", "node", "copies", "embedding", "codes", F.explode(F.array_distinct("codes")).alias("place"))
    counted = hashed.select("label", F.explode(F.array_distinct("codes")).alias("place")).groupBy("label", "place").agg(
        F.count(F.lit(1)).alias("rows")).where("rows > 1")
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    placed = rows.join(counted, ["label", "place"]).withColumn("side", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    keys = ["label", "place", "left", "right"]
    tasks = placed.select("label", "place", F.least("side", "other").alias("left"), F.greatest("side", "other").alias("right"),
                          "side", "node", "copies", "embedding", "codes").repartition(*keys).sortWithinPartitions(*keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[int, int, int]] = []
        for group in _sorted_groups(batches, keys):
            out += block_links(group, min_cosine)
            if len(out) > 50_000:
                yield _link_batch(out)
                out = []
        yield _link_batch(out)

    return tasks.mapInArrow(run, "node long, root long, links long")


def _link_batch(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["node", "root", "links"])


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links and components of all rows: (vec_id, n_links, component_id, kept).

    ``vectors`` has the columns vec_id (whole number), embedding (array) and label; others
    are ignored. Vectors are compared when their labels are equal. Rows without a label or
    id, and vectors that are null, empty, zero or hold null or non-finite components, link
    with nothing and are kept. Equal vectors count as links of each other but are compared
    with others only once. Rows that repeat a vec_id share a component. An empty table
    gives no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
              & F.coalesce(finite, F.lit(False)) & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select("vec_id", "embedding", "label")
    classes = write_and_reload(
        rows.where(usable).groupBy("label", "embedding").agg(
            F.min("vec_id").cast("long").alias("node"), F.count(F.lit(1)).alias("copies")), "distinct_vectors")
    found = write_and_reload(_verified_links(hashed_buckets(classes), min_cosine), "vector_links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("node", "root"), "vector_components").withColumnRenamed("node", "member")
    classes = classes.join(links, "node", "left").join(components, F.col("node") == F.col("member"), "left").select(
        F.col("label").alias("of_label"), F.col("embedding").alias("of_embedding"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    # Unusable vectors must not meet a class, so they are joined by a null.
    key = F.when(usable, F.col("embedding"))
    joined = rows.withColumn("key", key).join(
        classes, (F.col("label") == F.col("of_label")) & (F.col("key") == F.col("of_embedding")), "left")
    component = F.coalesce("component_id", F.col("vec_id").cast("long"))
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                         F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return near_duplicate_vectors(read_table(spark, source_dir, "embeddings"))
