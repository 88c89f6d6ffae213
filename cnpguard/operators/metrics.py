"""Evaluation of scored payments: by payment, merchant, money, first flag and month.

Every function takes a *scored* table ``(txn_id, merchant_id, ts, amount, class,
probability, flag)``. Queue rate = flagged / all, precision = flagged fraud / flagged,
recall = flagged fraud / fraud; a zero denominator gives null. All of them are
aggregations with map-side partial aggregation; only one-row results reach the
driver.
"""

from __future__ import annotations

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _rates(flagged: Column, flagged_fraud: Column, fraud: Column, total: Column, scale: float = 1.0) -> list[Column]:
    mult = F.lit(scale)
    return [
        (ratio(flagged, total) * mult).alias("queue_rate"),
        (ratio(flagged_fraud, flagged) * mult).alias("precision"),
        (ratio(flagged_fraud, fraud) * mult).alias("recall"),
    ]


def classification_metrics(scored: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 of the flags against the class."""
    flag = F.col("flag").cast("int")
    agg = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(flag == F.col("class")).alias("_correct"),
        F.count_if(F.col("flag")).alias("_flagged"),
        F.count_if(F.col("flag") & (F.col("class") == 1)).alias("_tp"),
        F.count_if(F.col("class") == 1).alias("_pos"),
    )
    p = ratio(F.col("_tp"), F.col("_flagged"))
    r = ratio(F.col("_tp"), F.col("_pos"))
    return agg.select(
        "rows",
        ratio(F.col("_correct"), F.col("rows")).alias("accuracy"),
        p.alias("precision"),
        r.alias("recall"),
        F.try_divide(F.lit(2.0) * p * r, p + r).alias("f1"),
    )


def roc_auc(scored: DataFrame) -> DataFrame:
    """Exact area under the ROC curve, equal probabilities counting one half.

    Uses Spark ML's evaluator with binning off: it groups equal scores, sorts them
    across partitions and accumulates per-partition counts, so no pairs are formed.
    Null when either class is absent.
    """
    spark = scored.sparkSession
    counts = scored.agg(
        F.count_if(F.col("class") == 1).alias("pos"), F.count_if(F.col("class") == 0).alias("neg")
    ).first()
    schema = T.StructType([T.StructField("auc", T.DoubleType(), True)])
    if not counts["pos"] or not counts["neg"]:
        return spark.createDataFrame([(None,)], schema)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC", numBins=0
    )
    prepared = scored.select(
        F.col("probability").cast("double").alias("probability"), F.col("class").cast("double").alias("label")
    )
    return spark.createDataFrame([(float(evaluator.evaluate(prepared)),)], schema)


def txn_metrics(scored: DataFrame) -> DataFrame:
    """The three rates over distinct payments."""
    agg = scored.agg(
        F.count_distinct("txn_id").alias("payments"),
        F.count_distinct(F.when(F.col("flag"), F.col("txn_id"))).alias("_flagged"),
        F.count_distinct(F.when(F.col("flag") & (F.col("class") == 1), F.col("txn_id"))).alias("_ff"),
        F.count_distinct(F.when(F.col("class") == 1, F.col("txn_id"))).alias("_fraud"),
    )
    return agg.select("payments", *_rates(F.col("_flagged"), F.col("_ff"), F.col("_fraud"), F.col("payments")))


def approx_txn_metrics(scored: DataFrame, rsd: float = 0.01) -> DataFrame:
    """:func:`txn_metrics` from HyperLogLog++ distinct counts (fixed-size state per task)."""
    agg = scored.agg(
        F.approx_count_distinct("txn_id", rsd).alias("payments_approx"),
        F.approx_count_distinct(F.when(F.col("flag"), F.col("txn_id")), rsd).alias("_flagged"),
        F.approx_count_distinct(F.when(F.col("flag") & (F.col("class") == 1), F.col("txn_id")), rsd).alias("_ff"),
        F.approx_count_distinct(F.when(F.col("class") == 1, F.col("txn_id")), rsd).alias("_fraud"),
    )
    return agg.select(
        "payments_approx", *_rates(F.col("_flagged"), F.col("_ff"), F.col("_fraud"), F.col("payments_approx"))
    )


def merchant_outcomes(scored: DataFrame) -> DataFrame:
    """Per merchant: flagged if any payment is flagged, fraud if any has class 1, total money."""
    return scored.groupBy("merchant_id").agg(
        F.max(F.col("flag").cast("int")).alias("m_flag"),
        F.max(F.col("class")).alias("m_fraud"),
        F.coalesce(F.sum("amount"), F.lit(0)).alias("m_amount"),
    )


def merchant_metrics(scored: DataFrame) -> DataFrame:
    m = merchant_outcomes(scored)
    agg = m.agg(
        F.count(F.lit(1)).alias("merchants"),
        F.count_if(F.col("m_flag") == 1).alias("_flagged"),
        F.count_if((F.col("m_flag") == 1) & (F.col("m_fraud") == 1)).alias("_ff"),
        F.count_if(F.col("m_fraud") == 1).alias("_fraud"),
    )
    return agg.select("merchants", *_rates(F.col("_flagged"), F.col("_ff"), F.col("_fraud"), F.col("merchants")))


def amount_metrics(scored: DataFrame) -> DataFrame:
    """Money-weighted rates counting every payment of a flagged merchant."""
    m = merchant_outcomes(scored)
    flagged = F.col("m_flag") == 1
    fraud = F.col("m_fraud") == 1
    agg = m.agg(
        F.sum("m_amount").cast("decimal(28,2)").alias("total_amount"),
        F.sum(F.when(flagged, F.col("m_amount")).otherwise(0)).alias("_flagged"),
        F.sum(F.when(flagged & fraud, F.col("m_amount")).otherwise(0)).alias("_ff"),
        F.sum(F.when(fraud, F.col("m_amount")).otherwise(0)).alias("_fraud"),
    )
    return agg.select("total_amount", *_rates(F.col("_flagged"), F.col("_ff"), F.col("_fraud"), F.col("total_amount")))


def threshold_tradeoff(scored: DataFrame) -> DataFrame:
    """The payment, merchant and money rates at each flag threshold of 0 to 99 percent.

    A payment is flagged at every threshold strictly below its probability, so one number,
    how many of them there are, places it. Payments and merchants are counted per such
    number once, and running sums over these 101 rows give all thresholds.
    """
    p = F.col("probability")
    near = F.ceil(p * 100)  # may be one off by rounding
    level = F.when(p <= (near - 1) / 100, near - 1).when(p > near / 100, near + 1).otherwise(near)
    placed = scored.select("merchant_id", "amount", F.col("class") == 1, F.least(F.greatest(level, F.lit(0)), F.lit(100))).toDF(
        "merchant_id", "amount", "fraud", "level")
    per_level = placed.groupBy("merchant_id", "level").agg(
        F.count(F.lit(1)).alias("txn"), F.count_if("fraud").alias("txn_fraud"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    merchants = per_level.groupBy("merchant_id").agg(
        F.max("level").alias("level"), F.sum("amount").alias("amount"), (F.sum("txn_fraud") > 0).alias("fraud"))
    kinds = ("txn", "merchant", "amount")
    sums = [k + end for k in kinds for end in ("", "_fraud")]
    parts = [
        per_level.select("level", "txn", "txn_fraud"),
        merchants.select("level", F.lit(1).alias("merchant"), F.col("fraud").cast("int").alias("merchant_fraud"), "amount",
                         F.when(F.col("fraud"), F.col("amount")).alias("amount_fraud")),
        scored.sparkSession.range(101).select(F.col("id").alias("level")),
    ]
    counts = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    by_level = counts.groupBy("level").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])
    above, everything = Window.orderBy(F.desc("level")), Window.partitionBy()
    totals = by_level.select(
        "level", *[F.sum(c).over(above).alias(c) for c in sums], *[F.sum(c).over(everything).alias(f"all_{c}") for c in sums])
    return totals.where("level > 0").select(
        (F.col("level") - 1).cast("int").alias("threshold_pct"),
        *[rate.alias(f"{k}_{name}") for k in kinds for name, rate in (
            ("queue_rate", ratio(F.col(k), F.col(f"all_{k}"))),
            ("precision", ratio(F.col(f"{k}_fraud"), F.col(k))),
            ("recall", ratio(F.col(f"{k}_fraud"), F.col(f"all_{k}_fraud"))))])


def side_report(scored: DataFrame) -> DataFrame:
    """Accuracy of the flags and area under the ROC curve on each side, train and test, of a scored split."""
    rows = []
    for side in ("train", "test"):
        part = scored.where(F.col("side") == side)
        flags = classification_metrics(part).first()
        fraud = part.where("class = 1").count()
        rows.append((side, flags["rows"], fraud, *[flags[c] for c in ("accuracy", "precision", "recall", "f1")],
                     roc_auc(part).first()["auc"]))
    return scored.sparkSession.createDataFrame(
        rows, "side string, payments long, fraud_payments long, accuracy double, precision double, recall double, f1 double, auc double")


def first_flags(scored: DataFrame) -> DataFrame:
    """Per merchant, the earliest flagged payment time and whether any payment is fraud."""
    return scored.groupBy("merchant_id").agg(
        F.min(F.when(F.col("flag"), F.col("ts"))).alias("first_flag_ts"),
        F.max(F.col("class")).alias("m_fraud"),
    )


def first_flag_payments(scored: DataFrame) -> DataFrame:
    """Payments of flagged merchants at or after the merchant's first flag (ties included)."""
    ff = first_flags(scored).where(F.col("first_flag_ts").isNotNull()).select("merchant_id", "first_flag_ts")
    return (
        scored.join(ff, "merchant_id", "inner")
        .where(F.col("ts") >= F.col("first_flag_ts"))
        .select("txn_id", "merchant_id", "ts", "amount", "class", "first_flag_ts")
    )


def flagged_hours(scored: DataFrame) -> DataFrame:
    """Per merchant and hour: payments, money, and the money from the merchant's first flag on.

    Rows are added up per hour before a merchant's hours are put in order, so the payments of
    a busy merchant never meet in one task. ``post_flag`` tells whether the hour has any payment at
    or after the first flag, ``m_fraud`` whether any payment of the merchant is fraud.
    """
    amount, fraud = F.coalesce("amount", F.lit(0)), F.col("class") == 1
    first = F.min(F.when(F.col("flag"), F.col("ts"))).over(Window.partitionBy("merchant_id", "hour"))
    rows = scored.withColumn("hour", F.date_trunc("hour", "ts")).withColumn("first", first)
    hours = rows.groupBy("merchant_id", "hour").agg(
        F.count(F.lit(1)).alias("txn"), F.count_if("flag").alias("txn_flag"), F.count_if(F.col("flag") & fraud).alias("txn_flag_fraud"),
        F.count_if(fraud).alias("txn_fraud"), F.sum(amount).alias("amount"),
        F.sum(F.when(F.col("ts") >= F.col("first"), amount).otherwise(0)).alias("own_post"))
    merchant = Window.partitionBy("merchant_id")
    flagged_before = F.coalesce(F.sum("txn_flag").over(merchant.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)) > 0, F.lit(False))
    return hours.select(
        "*", F.when(flagged_before, F.col("amount")).otherwise(F.col("own_post")).alias("post_amount"),
        (flagged_before | (F.col("txn_flag") > 0)).alias("post_flag"), (F.sum("txn_fraud").over(merchant) > 0).alias("m_fraud"))


def post_flag_amount_metrics(scored: DataFrame) -> DataFrame:
    """Money-weighted rates counting only payments from each merchant's first flag on."""
    fraud = F.col("m_fraud")
    agg = flagged_hours(scored).agg(
        F.sum("amount").alias("_total"),
        F.sum("post_amount").alias("_flagged"),
        F.sum(F.when(fraud, F.col("post_amount")).otherwise(0)).alias("_ff"),
        F.sum(F.when(fraud, F.col("amount")).otherwise(0)).alias("_fraud"),
    )
    return agg.select(*_rates(F.col("_flagged"), F.col("_ff"), F.col("_fraud"), F.col("_total")))


def monthly_metrics(scored: DataFrame) -> DataFrame:
    """Per UTC month, merchant and post-flag money rates in percent; flags carry across months."""
    fraud = F.col("m_fraud")
    per_merchant = flagged_hours(scored).groupBy(F.trunc("hour", "month").alias("month"), "merchant_id").agg(
        F.max("post_flag").alias("mm_flag"),
        F.first("m_fraud").alias("m_fraud"),
        F.sum("amount").alias("mm_amount"),
        F.sum("post_amount").alias("mm_post"),
    )
    flagged = F.col("mm_flag")
    agg = per_merchant.groupBy("month").agg(
        F.count(F.lit(1)).alias("_m"),
        F.count_if(flagged).alias("_mf"),
        F.count_if(flagged & fraud).alias("_mff"),
        F.count_if(fraud).alias("_mfr"),
        F.sum("mm_amount").alias("_a"),
        F.sum("mm_post").alias("_af"),
        F.sum(F.when(fraud, F.col("mm_post")).otherwise(0)).alias("_aff"),
        F.sum(F.when(fraud, F.col("mm_amount")).otherwise(0)).alias("_afr"),
    )
    return agg.select(
        "month",
        (ratio(F.col("_mf"), F.col("_m")) * 100).alias("merchant_queue_pct"),
        (ratio(F.col("_mff"), F.col("_mf")) * 100).alias("merchant_precision_pct"),
        (ratio(F.col("_mff"), F.col("_mfr")) * 100).alias("merchant_recall_pct"),
        (ratio(F.col("_af"), F.col("_a")) * 100).alias("amount_queue_pct"),
        (ratio(F.col("_aff"), F.col("_af")) * 100).alias("amount_precision_pct"),
        (ratio(F.col("_aff"), F.col("_afr")) * 100).alias("amount_recall_pct"),
    )


# Chance that a merchant is drawn at most 0, 1, 2 ... times when as many are drawn as there are.
DRAWN_AT_MOST = tuple(math.exp(-1) * sum(1 / math.factorial(j) for j in range(k + 1)) for k in range(12))


def metric_intervals(scored: DataFrame, repeats: int = 1000) -> DataFrame:
    """The payment, merchant, money and post-flag rates with the range that other merchants could have given.

    Merchants are redrawn with replacement ``repeats`` times, each with all its payments. How
    often a repeat draws a merchant follows from a hash of both, by the Poisson distribution that such
    draws have among many merchants. So one aggregation covers all repeats, and reruns agree.
    """
    cents = {c: F.sum(F.col(c) * 100).cast("long").alias(c) for c in ("amount", "post_amount")}
    sums = flagged_hours(scored).groupBy("merchant_id").agg(
        *[F.sum(c).alias(c) for c in ("txn", "txn_flag", "txn_flag_fraud", "txn_fraud")], *cents.values())
    flag, fraud = F.col("txn_flag") > 0, F.col("txn_fraud") > 0

    def family(total: Column, flagged: Column) -> tuple[Column, ...]:
        return total, flagged, F.when(fraud, flagged).otherwise(0), F.when(fraud, total).otherwise(0)

    one, amount = F.lit(1), F.col("amount")
    families = {
        "txn": tuple(F.col(c) for c in ("txn", "txn_flag", "txn_flag_fraud", "txn_fraud")),
        "merchant": family(one, F.when(flag, 1).otherwise(0)),
        "amount": family(amount, F.when(flag, amount).otherwise(0)),
        "post_flag_amount": family(amount, F.col("post_amount")),
    }
    parts = [(f"{name}_{i}", c) for name, columns in families.items() for i, c in enumerate(columns)]
    merchants = sums.select("merchant_id", *[c.cast("long").alias(n) for n, c in parts])
    chance = F.pmod(F.xxhash64("merchant_id", "repeat"), F.lit(1 << 40)) / float(1 << 40)
    drawn = sum((chance >= limit).cast("int") for limit in DRAWN_AT_MOST)
    draws = merchants.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(repeats)))).withColumn(
        "drawn", F.when(F.col("repeat") == 0, 1).otherwise(drawn))  # repeat 0 is the table as it is
    totals = draws.groupBy("repeat").agg(*[F.sum(F.col(n) * F.col("drawn")).alias(n) for n, _ in parts])
    rates = []
    for name in families:
        total, flagged, both, positive = (F.col(f"{name}_{i}") for i in range(4))
        rates += [(f"{name}_queue_rate", ratio(flagged, total)), (f"{name}_precision", ratio(both, flagged)),
                  (f"{name}_recall", ratio(both, positive))]
    rows = totals.select("repeat", F.inline(F.array(*[F.struct(F.lit(n).alias("metric"), r.alias("rate")) for n, r in rates])))
    value, redrawn = F.max(F.when(F.col("repeat") == 0, F.col("rate"))), F.when(F.col("repeat") > 0, F.col("rate"))
    return rows.groupBy("metric").agg(value.alias("value"), *[
        F.when(value.isNotNull(), F.percentile(redrawn, F.lit(q))).alias(n) for n, q in (("lower", 0.025), ("upper", 0.975))])


def fraud_prevalence(population: DataFrame, splits: DataFrame | None) -> DataFrame:
    """Share of positive payments and merchants overall and per split side."""
    def summarise(df: DataFrame, scope: Column) -> DataFrame:
        per_merchant = df.groupBy(scope.alias("scope"), "merchant_id").agg(
            F.count(F.lit(1)).alias("_n"), F.count_if(F.col("class") == 1).alias("_pos")
        )
        return per_merchant.groupBy("scope").agg(
            F.sum("_n").alias("payments"),
            F.sum("_pos").alias("positive_payments"),
            F.count(F.lit(1)).alias("merchants"),
            F.count_if(F.col("_pos") > 0).alias("positive_merchants"),
        )

    parts = summarise(population, F.lit("all"))
    if splits is not None:
        scope = F.concat(F.lit("split"), F.col("split").cast("string"), F.lit("_"), F.col("side"))
        parts = parts.unionByName(summarise(splits, scope))
    return parts.select(
        "scope",
        F.col("payments").cast("long").alias("payments"),
        F.col("positive_payments").cast("long").alias("positive_payments"),
        ratio(F.col("positive_payments"), F.col("payments")).alias("payment_share"),
        "merchants",
        "positive_merchants",
        ratio(F.col("positive_merchants"), F.col("merchants")).alias("merchant_share"),
    )
