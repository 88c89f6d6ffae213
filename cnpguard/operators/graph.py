"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnpguard.sources.tables import scratch_tables, write_and_reload


def _attach_to_smallest(edges: DataFrame, centres: DataFrame) -> DataFrame:
    """Edges from every neighbour of a centre to the smallest node around that centre.

    ``edges`` holds (centre, node) pairs; ``centres`` adds each centre to its own group.
    The smallest node comes from a partially aggregated minimum, so a node with very many
    neighbours is never gathered in one task.
    """
    smallest = edges.groupBy("centre").agg(F.least(F.min("node"), F.col("centre")).alias("root"))
    joined = centres.join(smallest, "centre")
    return joined.where(F.col("node") != F.col("root")).select("node", "root")


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """Smallest reachable node of every node that has an edge: columns (node, component).

    ``edges`` has two columns of one orderable type, in either direction. Null ends and
    self-loops are ignored, repeats are harmless, and an edge table without rows gives no
    rows. Rounds of "connect larger neighbours to the smallest one" and "connect smaller
    neighbours and the node itself to the smallest one" turn every component into a star
    in a number of rounds that grows with the logarithm of its size. Each round is
    written to shared storage, which keeps the lineage short.
    """
    a, b = edges.columns
    pairs = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    with scratch_tables(edges.sparkSession) as write:
        links = write(pairs.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), name)
        state = None
        while True:
            both = links.select(F.col("node").alias("centre"), F.col("root").alias("node")).unionByName(
                links.select(F.col("root").alias("centre"), "node")
            )
            larger = both.where(F.col("node") > F.col("centre"))
            wide = _attach_to_smallest(both, larger).distinct()
            down = wide.select(F.col("node").alias("centre"), F.col("root").alias("node"))
            itself = down.select("centre", F.col("centre").alias("node")).distinct()
            links = write(_attach_to_smallest(down, down.unionByName(itself)).distinct(), name)
            seen = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
            if seen == state:
                break
            state = seen
        roots = links.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct()
        return write_and_reload(links.select("node", F.col("root").alias("component")).unionByName(roots), name)
