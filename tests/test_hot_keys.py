"""Joins and sums when one merchant holds a third of all rows; the rows are made up for the test."""

from pyspark.sql import functions as F

from cnpguard.operators.hot_keys import hot_keys, join_split


def test_hot_merchant_is_split_evenly_and_nothing_changes(spark):
    merchant = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 100 == 1, None).otherwise(F.concat(F.lit("m"), F.col("id") % 5000))
    rows = spark.range(60_000).select(F.col("id").alias("txn_id"), merchant.alias("merchant_id"))
    table = rows.select("merchant_id", F.length("merchant_id").alias("size")).distinct().where("merchant_id != 'm7'")
    hot = hot_keys(rows, "merchant_id", share=0.01)
    assert [tuple(r) for r in hot.collect()] == [("hot", 34)]
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = join_split(rows, table, "merchant_id", "txn_id", hot)
        known = joined.where("merchant_id IS NOT NULL").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(known) == 8 and max(r["count"] for r in known) < 1.5 * sum(r["count"] for r in known) / 8
    plain = rows.join(table, "merchant_id", "left")
    assert joined.columns == plain.columns
    assert joined.exceptAll(plain).count() == plain.exceptAll(joined).count() == 0
