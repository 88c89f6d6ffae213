"""Shopper roll-up jobs: orders, builder plans, online stores and sales lists per shopper."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnpguard.operators import shoppers as shp
from cnpguard.plans import merchant_jobs
from cnpguard.session import configure
from cnpguard.sources.tables import read_table

STORE_PRODUCT = "STORE2"
HARDWARE_PRODUCTS = (880101, 880102, 880103)


def shopper_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "shopper_orders")


def builder_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "builder_sessions").where("shopper_id IS NOT NULL").select(
        "shopper_id", F.col("plan_line").alias("product_line"), "vertical", "vertical_group", "website_count", "order_count")


def store_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "store_orders").where("shopper_id IS NOT NULL").select(
        "shopper_id", F.upper("product").alias("product"), "payment_type", F.lower("domain_name").alias("domain"),
        "order_number", F.col("sales").alias("gmv"))


def shopper_sites(spark: SparkSession, sf_dir: str) -> DataFrame:
    return builder_sessions(spark, sf_dir).groupBy("shopper_id").agg(
        F.sum("website_count").alias("sites"), F.sum("order_count").alias("orders"))


def sales_list(spark: SparkSession, sf_dir: str, kind: str) -> DataFrame:
    return read_table(spark, sf_dir, "sales_lists").where(F.col("list_type") == kind)


def valid_shopper_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    configure(spark)
    return shp.valid_shopper_orders(shopper_orders(spark, sf_dir))


def plan_tier_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    configure(spark)
    return shp.plan_tier_flags(builder_sessions(spark, sf_dir))


def shopper_commerce_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    configure(spark)
    return shp.shopper_commerce_totals(store_orders(spark, sf_dir), STORE_PRODUCT)


def distinct_value_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    configure(spark)
    valid = shp.valid_shopper_orders(shopper_orders(spark, sf_dir))
    return shp.distinct_value_lists(store_orders(spark, sf_dir), builder_sessions(spark, sf_dir), valid,
                                    STORE_PRODUCT)


def keyword_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    return shp.keyword_flags(distinct_value_lists(spark, sf_dir))


def site_order_ratio_bucket(spark: SparkSession, sf_dir: str) -> DataFrame:
    configure(spark)
    return shp.site_order_ratio_bucket(shopper_sites(spark, sf_dir))


def cohort_membership_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    configure(spark)
    cohort, campaign = (sales_list(spark, sf_dir, kind) for kind in ("COHORT", "CAMPAIGN"))
    shoppers = read_table(spark, sf_dir, "shoppers")
    valid = shp.valid_shopper_orders(shopper_orders(spark, sf_dir))
    return shp.cohort_membership_flags(shoppers, cohort, campaign, valid, HARDWARE_PRODUCTS)


def shopper_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The roll-ups that are numbers, one row per shopper, for the model table."""
    totals = shopper_commerce_totals(spark, sf_dir).select(
        "shopper_id", F.col("domain_count").alias("store_domains"), F.col("order_count").alias("store_orders"),
        F.col("gmv_lifetime").alias("store_sales"))
    sites = site_order_ratio_bucket(spark, sf_dir).withColumnsRenamed({"sites": "site_count", "orders": "site_orders"})
    return plan_tier_flags(spark, sf_dir).join(totals, "shopper_id", "full").join(keyword_flags(spark, sf_dir), "shopper_id", "full").join(
        sites, "shopper_id", "full").join(cohort_membership_flags(spark, sf_dir), "shopper_id", "full")


def merchant_master(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The wide merchant table with every shopper roll-up attached."""
    lists = distinct_value_lists(spark, sf_dir)
    rollups = [
        plan_tier_flags(spark, sf_dir),
        shopper_commerce_totals(spark, sf_dir),
        lists,
        shp.keyword_flags(lists),
        site_order_ratio_bucket(spark, sf_dir),
        cohort_membership_flags(spark, sf_dir),
    ]
    return merchant_jobs.merchant_master(spark, sf_dir, shopper_rollups=rollups)
