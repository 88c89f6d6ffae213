"""Prefix tree of conversations: which turns many conversations share, and what packing them together saves.

Each conversation becomes rows of a few turn columns, and ``GROUP BY ROLLUP`` over these columns
groups all its prefixes at once. A long conversation goes on in further rows, keyed by the node
where the row before ends, so its length doesn't matter.

Sums over the tree below a node need no walk through the tree. A conversation *owns* the nodes of
which it is the smallest member, and these are always the last ones on its path. Whatever it doesn't
own it shares with a smaller conversation, so every such sum is a sum over members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cnpguard.sources.tables import scratch_tables, write_and_reload

BLOCK = 4  # turn columns of one row
ID_RANGE = 1024  # conversation ids are joined to text in ranges of this many
TURNS = [f"turn_{k}" for k in range(1, BLOCK + 1)]


def turn_blocks(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Rows of ``BLOCK`` consecutive turns: (conv_id, block, prior, turn_1 ..., n_turns, n_chars).

    A turn column holds the 128-bit key of all turns up to this one and the length of the
    texts before it; ``prior`` is the key before the row. ``conversations`` may name
    conversations without turns.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"),
        F.char_length(text).cast("long").alias("chars"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("long").alias("conv_id")).distinct(), allowMissingColumns=True)
    # The hashes only settle the order of turns with the same number, the same way in each conversation.
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy(F.col("a").isNotNull(), F.col("turn").asc_nulls_first(), "a", "b")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.select("*", F.count("a").over(upto).alias("place"), F.sum("chars").over(upto).alias("upto"))
    keyed = placed.select(
        "conv_id", "chars", "place", "upto",
        *[F.bit_xor(F.when(F.col("a").isNotNull(), F.xxhash64(*keys))).over(upto).alias(name)
          for name, keys in (("key_a", ("place", "a", "b")), ("key_b", ("b", "a", "place")))],
        F.max("place").over(whole).alias("n_turns"), F.coalesce(F.sum("chars").over(whole), F.lit(0)).alias("n_chars"))
    slot = F.greatest(F.col("place") - 1, F.lit(0))
    inside = F.pmod(slot, F.lit(BLOCK)) + 1
    key = F.struct(F.col("key_a").alias("a"), F.col("key_b").alias("b"), (F.col("upto") - F.col("chars")).alias("before"))
    before = F.lag(F.struct(F.col("key_a").alias("a"), F.col("key_b").alias("b"))).over(whole.orderBy("place"))
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    return keyed.select("*", before.alias("last")).groupBy("conv_id", F.floor(slot / BLOCK).alias("block"), "n_turns", "n_chars").agg(
        F.max(F.when((inside == 1) & (F.col("place") > 1), F.col("last"))).alias("prior"),
        *[F.max(F.when((inside == k) & (F.col("place") > 0), key)).alias(name) for k, name in enumerate(TURNS, start=1)],
    ).withColumn("prior", F.coalesce("prior", root))


def prefix_groups(blocks: DataFrame, **sums: str) -> DataFrame:
    """One row per node: its key, its parent's key, depth, length of the texts before its last turn, and ``sums``."""
    columns = ", ".join(TURNS)
    groups = blocks.sparkSession.sql(
        f"SELECT prior, block, {columns}, {BLOCK} - bit_count(grouping_id()) AS level, "
        f"{', '.join(f'{e} AS {n}' for n, e in sums.items())} "
        f"FROM {{blocks}} GROUP BY prior, block, ROLLUP({columns})", blocks=blocks)
    # A shorter row has groups for columns that it lacks, and later rows repeat the node that they start from.
    own = F.get(F.array(*TURNS), F.col("level") - 1)
    above = F.get(F.array(*TURNS), F.col("level") - 2)
    top = (F.col("level") == 0) & (F.col("block") == 0)
    named = groups.select("prior", "block", "level", top.alias("top"), own.alias("own"), above.alias("above"), *sums)
    key = F.when(F.col("top"), F.col("prior")).otherwise(F.struct("own.a", "own.b"))
    parent = F.when(F.col("level") == 1, F.col("prior")).when(F.col("level") > 1, F.struct("above.a", "above.b"))
    return named.where("top OR own IS NOT NULL").select(
        key.alias("node"), parent.alias("parent"), (F.col("block") * BLOCK + F.col("level")).alias("depth"),
        F.coalesce("own.before", F.lit(0)).alias("before"), *sums)


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts in order, joined by commas; rows of a node follow each other."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if key == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                done.append((node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(ids.encode())
        yield _digest_rows(batch.schema.field("node").type, done)
    if node is not None:
        yield _digest_rows(pa.struct([("a", pa.int64()), ("b", pa.int64())]), [(node, digest.hexdigest())])


def _digest_rows(key: pa.DataType, rows: list[tuple[dict, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows], key), pa.array([d for _, d in rows], pa.string())],
                                      names=["node", "ends_sha256"])


def end_digests(blocks: DataFrame) -> DataFrame:
    """Per node where conversations end: SHA-256 of their ids in ascending order, joined by commas.

    Ids are first joined in ranges of bounded size. A node where very many conversations end is
    then read as a stream of such texts, never held in memory.
    """
    left = F.col("n_turns") - F.col("block") * BLOCK
    last = F.get(F.array(*TURNS), (left - 1).cast("int"))
    ends = blocks.where(left <= BLOCK).select(
        "conv_id", F.when(left == 0, F.col("prior")).otherwise(F.struct(last["a"].alias("a"), last["b"].alias("b"))).alias("node"))
    texts = ends.groupBy("node", F.floor(F.col("conv_id") / ID_RANGE).alias("place")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))
    return texts.repartition("node").sortWithinPartitions("node", "place").select("node", "ids").mapInArrow(
        _joined_digests, "node struct<a: long, b: long>, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the prefix tree of conversations.

    ``turns`` has the columns conv_id, turn, role and text; others are ignored. Turns follow their
    number, nulls first; a null role or text counts as empty. Repeated turns are turns of their own.
    Rows without a conv_id belong to no conversation and are left out. ``conversations`` (conv_id)
    adds conversations that may have no turns; they end at the root. Without any conversation there are no rows.

    Columns: conv_id (smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens (characters that members share with a smaller member, from this node's last turn on)
    and ends_sha256 (digest of the ids that end here).
    """
    with scratch_tables(turns.sparkSession) as write:
        blocks = write(turn_blocks(turns, conversations), "turn_blocks")
        groups = write(prefix_groups(blocks, conv_id="min(conv_id)", longest="max(n_turns)"), "prefix_groups")
        owned = groups.groupBy("conv_id").agg(
            F.min("before").alias("shared"), F.max((F.col("longest") == F.col("depth")).cast("int")).alias("leaf"))
        members = blocks.join(owned, "conv_id", "left").withColumns(
            {"shared": F.coalesce("shared", "n_chars"), "leaf": F.coalesce("leaf", F.lit(0))})
        nodes = write(prefix_groups(
            members, conv_id="min(conv_id)", n_convs="count(*)", n_leaves="sum(leaf)", shared="sum(shared)",
            own_shared="min_by(shared, conv_id)"), "prefix_nodes")
        children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
        described = nodes.join(children, "node", "left").join(end_digests(blocks), "node", "left")
        parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
        saved = F.col("shared") - F.col("own_shared") - (F.col("n_convs") - 1) * F.col("before")
        return write_and_reload(described.join(parents, "parent", "left").select(
            "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
            F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", saved.alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")), "conversation_trie")
