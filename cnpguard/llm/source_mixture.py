"""Mix sources to target weights by weighted sampling without replacement.

A source that should give more words than it has is first taken whole as often as it
fits, then a last part of it is sampled. The sample takes documents in the order of
exponential keys -ln(u) / quality (Efraimidis and Spirakis), so a better document is more
likely to be in it, until the running total of words reaches what is still missing.

The running total needs no sort of a whole source in one task. Keys fall into bins by
their cumulative probability; word counts per source and bin give the bin in which the
budget runs out, and only the rows of that bin are sorted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cnpguard.llm.text_batches import WORD_PATTERN
from cnpguard.sources.tables import read_table, write_and_reload

SOURCE_WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2.0
BINS = 10_000
QUALITY_WEIGHTS = {1: 2.0, 0: 0.5}


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = TOTAL_SHARE,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Target words per source: columns (source, source_size, target).

    Sources in code-point order, the null source last, take the weights in turn and share
    ``share`` times all words. No target exceeds ``max_epochs`` times its source's size;
    what a full source can't take goes to the others by weight. That water level is found
    from running sums over the sources ordered by the level at which each one is full.
    """
    named = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    full = F.col("source_size") * max_epochs
    by_level = Window.orderBy(F.col("full_at"), F.col("place"))
    rows = named.withColumn("place", place).withColumn("weight", weight).withColumn("full_at", full / F.col("weight"))
    everything = Window.partitionBy()
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * share
    # The level if this source and all later ones are not full; it holds from the first source it doesn't fill.
    level = (budget - F.coalesce(F.sum(full).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    holds = rows.withColumn("level", level).withColumn(
        "first", F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "place", "level")))
    settled = F.min("first").over(everything)["level"]
    return holds.withColumn("settled", settled).select(
        "source", "source_size", F.least(full, F.coalesce(F.col("settled") * F.col("weight"), full)).alias("target"))


def with_keys(docs: DataFrame, quality: F.Column, seed: int) -> DataFrame:
    """Adds the exponential key of each document and its bin; both depend on the id and seed alone."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) + 0.5) / float(2 ** 53)
    key = -F.log(uniform) / quality
    return docs.withColumn("sample_key", key).withColumn(
        "sample_bin", F.least(F.floor((1 - F.exp(-key)) * BINS), F.lit(BINS - 1)))


def sampling_plan(keyed: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole ``epochs`` and the last key (``cut_key``, ``cut_id``) of the fractional sample.

    ``keyed`` has the columns doc_id, source, size, sample_key and sample_bin. The last
    document of the sample is taken if that brings the source nearer to its target.
    """
    budgets = targets.where("source_size > 0").select(
        F.col("source").alias("of"), "source_size", "target",
        F.floor(F.col("target") / F.col("source_size")).alias("epochs")
    ).withColumn("missing", F.col("target") - F.col("epochs") * F.col("source_size"))
    bins = keyed.groupBy("source", "sample_bin").agg(F.sum("size").alias("bin_size"))
    running = F.sum("bin_size").over(Window.partitionBy("source").orderBy("sample_bin"))
    cut_bins = bins.withColumn("before", running - F.col("bin_size")).join(
        budgets, F.col("source").eqNullSafe(F.col("of"))
    ).where((F.col("missing") >= F.col("before")) & (F.col("missing") < F.col("before") + F.col("bin_size"))).select(
        "of", F.col("sample_bin").alias("cut_bin"), "before", "missing")
    near = keyed.join(cut_bins, F.col("source").eqNullSafe(F.col("of")) & (F.col("sample_bin") == F.col("cut_bin")))
    order = Window.partitionBy("source").orderBy("sample_key", "doc_id")  # ties are rows with one id: taken together
    tied = Window.partitionBy("source", "sample_key", "doc_id")
    near = near.withColumn("tied", F.sum("size").over(tied)).withColumn("upto", F.sum("size").over(order))
    taken = near.where(F.col("before") + F.col("upto") - F.col("tied") / 2 <= F.col("missing"))
    last = taken.groupBy("source").agg(F.max(F.struct("sample_key", F.coalesce("doc_id", F.lit(0)).alias("id"))).alias("cut"))
    return budgets.join(cut_bins.select(F.col("of").alias("cut_source"), "cut_bin"),
                        F.col("of").eqNullSafe(F.col("cut_source")), "left").join(
        last, F.col("of").eqNullSafe(F.col("source")), "left").select(
        "of", "source_size", "target", "epochs", "cut_bin", F.col("cut.sample_key").alias("cut_key"),
        F.col("cut.id").alias("cut_id"))


def copies(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds how many ``copies`` of each document the mix holds; documents of empty sources have none."""
    own = F.struct("sample_key", F.coalesce("doc_id", F.lit(0)).alias("id"))
    cut = F.struct(F.col("cut_key").alias("sample_key"), F.col("cut_id").alias("id"))
    sampled = (F.col("sample_bin") < F.col("cut_bin")) | (
        (F.col("sample_bin") == F.col("cut_bin")) & F.col("cut_key").isNotNull() & (own <= cut))
    joined = keyed.join(plan, F.col("source").eqNullSafe(F.col("of")), "left")
    return joined.withColumn("copies", F.coalesce(F.col("epochs") + F.coalesce(sampled, F.lit(False)).cast("long"), F.lit(0)))


def document_quality(labels: DataFrame) -> DataFrame:
    """Sampling weight per labelled document: better ones are more likely in a fractional sample.

    Written first, so that joins with it know its size before they decide to move any text.
    """
    weight = reduce(lambda other, q: F.when(F.col("quality") == q[0], q[1]).otherwise(other),
                    QUALITY_WEIGHTS.items(), F.lit(1.0))
    return write_and_reload(labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("labelled")).agg(
        F.min(weight).alias("quality")), "sampling_weights")


def plan_mixture(docs: DataFrame, labels: DataFrame, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Word counts and sampling keys of all documents, and the plan to sample them by.

    A null text has size 0. Repeated rows count each for themselves and are sampled
    together. Rows without an id share one key per source. Unlabelled documents have
    weight 1. An empty table gives an empty plan.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", size.alias("size")).join(
        document_quality(labels), F.col("doc_id") == F.col("labelled"), "left")
    keyed = write_and_reload(
        with_keys(sized, F.coalesce("quality", F.lit(1.0)), seed).drop("labelled", "quality"), "mixture_keys")
    return keyed, write_and_reload(sampling_plan(keyed, source_targets(keyed)), "mixture_plan")


def mixture_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the mix takes of every document, against the size and target of its source."""
    keyed, plan = plan_mixture(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
    return copies(keyed, plan).select(
        "doc_id", "size", F.coalesce("source_size", F.lit(0)).cast("long").alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"), (F.col("copies") * F.col("size")).cast("long").alias("taken"),
        "copies", "source")


def mix_documents(docs: DataFrame, labels: DataFrame, seed: int = 7) -> DataFrame:
    """The mixed corpus: every document as often as the mix holds it, with its columns unchanged."""
    _, plan = plan_mixture(docs, labels, seed)
    keyed = with_keys(
        docs.select(F.struct("*").alias("document"), "doc_id", "source").join(
            document_quality(labels), F.col("doc_id") == F.col("labelled"), "left"),
        F.coalesce("quality", F.lit(1.0)), seed)
    return copies(keyed, plan).where("copies > 0").select(
        "document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("document.*")
