"""Jobs over onboarding applications, their risk variables and the shopper accounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnpguard.config import DEFAULT, Config
from cnpguard.operators import merchants as mer
from cnpguard.operators import onboarding as onb
from cnpguard.operators.payments import spine_merchants
from cnpguard.operators.snapshots import newest_per_key
from cnpguard.plans.context import RunContext


def _collapsed(ctx: RunContext) -> DataFrame:
    return onb.collapse_application_vars(ctx.t.application_vars)


def collapse_application_vars(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return _collapsed(RunContext(spark, source_dir, cfg))


def decided_applications(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    ctx = RunContext(spark, source_dir, cfg)
    return onb.decided_applications(ctx.t.application_cases, ctx.t.applications)


def device_threat_pairs(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return onb.device_threat_pairs(_collapsed(RunContext(spark, source_dir, cfg)))


def region_pairs(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return onb.region_pairs(_collapsed(RunContext(spark, source_dir, cfg)))


def list_heads(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return onb.list_heads(_collapsed(RunContext(spark, source_dir, cfg)))


def risk_code_flags(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Per application, one 0/1 flag for each representative and business risk code."""
    collapsed = _collapsed(RunContext(spark, source_dir, cfg))
    return collapsed.select("application_id", *onb.risk_code_flags(collapsed))


def phone_identity_codes(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return onb.phone_identity_codes(_collapsed(RunContext(spark, source_dir, cfg)))


def ip_email_codes(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return onb.ip_email_codes(_collapsed(RunContext(spark, source_dir, cfg)))


def business_type_code(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return onb.business_type_code(_collapsed(RunContext(spark, source_dir, cfg)))


def onboarding_numeric_defaults(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return onb.onboarding_numeric_defaults(_collapsed(RunContext(spark, source_dir, cfg)))


def shopper_profile(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return onb.shopper_profile(RunContext(spark, source_dir, cfg).t.shoppers, cfg.as_of.year)


def merchant_presence_flags(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    ctx = RunContext(spark, source_dir, cfg)
    urls = mer.merchant_urls(ctx.t.merchants, ctx.spine, cfg)
    decided = onb.decided_applications(ctx.t.application_cases, ctx.t.applications)
    return onb.merchant_presence_flags(spine_merchants(ctx.spine), urls, _collapsed(ctx), decided)


def build_merchant_master(
    ctx: RunContext, shopper_rollups: Sequence[DataFrame] = ()
) -> DataFrame:
    """Decided applications star-joined to the shopper profile, roll-ups and collapsed variables.

    Every side is reduced to one row per join key first, so no join multiplies rows;
    the result has one row per decided application (``merchant_id``), keeping its
    newest case.
    """
    decided = onb.decided_applications(ctx.t.application_cases, ctx.t.applications)
    one_case = newest_per_key(decided, ["application_id"], [F.col("case_id").desc()])
    profile = onb.shopper_profile(ctx.t.shoppers, ctx.cfg.as_of.year)
    master = one_case.join(profile, "shopper_id", "left")
    for rollup in shopper_rollups:
        master = master.join(rollup, "shopper_id", "left")
    return master.join(_collapsed(ctx), "application_id", "left").withColumnRenamed("application_id", "merchant_id")


def merchant_master(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT,
                    shopper_rollups: Sequence[DataFrame] = ()) -> DataFrame:
    """The wide merchant table; ``shopper_rollups`` are one-row-per-shopper tables to attach."""
    return build_merchant_master(RunContext(spark, source_dir, cfg), shopper_rollups)
