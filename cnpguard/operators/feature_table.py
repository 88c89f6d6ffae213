"""The model tables: payment-level features, merchant features, and their one join.

Payment features come from one timeline pass that takes a payment's own attributes along.
Merchant features are built at merchant grain (one row per spine merchant, defaults applied
there so merchants with no application get them too) and join payments at the end of that pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cnpguard import config as C
from cnpguard.config import Config
from cnpguard.functions.text import ordinal_code
from cnpguard.operators import features as feat
from cnpguard.operators import onboarding as onb

KEYS = ("txn_id", "merchant_id", "ts")
# Attributes of a payment's own row that are features.
ATTRIBUTES = ("subtype_code", "store_flag", "plugin_flag", "standalone_flag", "invoicing_flag", "channel_code", "days_since_created")


def payment_feature_table(
    current: DataFrame,
    spine: DataFrame,
    declines: DataFrame,
    chargebacks: DataFrame,
    payouts: DataFrame,
    bank_accounts: DataFrame,
    first_attempts: DataFrame,
    urls: DataFrame,
    cfg: Config,
    merchant_features: DataFrame | None = None,
) -> DataFrame:
    """All payment-level features of the spine, one row per ``txn_id``, no nulls left.

    ``spine`` has the columns that payment attributes come from. What a merchant's payments have in common,
    with ``merchant_features`` if given, meets them in the timeline pass, so wide rows are never shuffled.
    """
    hist = feat.all_history_features(
        current, spine.select("*", *feat.row_attributes()), declines, chargebacks, payouts, bank_accounts, cfg,
        carried=[F.col(c) for c in ("amount", *ATTRIBUTES)],
        beside=_per_merchant(first_attempts, urls, merchant_features))
    df = feat.history_rate_features(hist, cfg, keep=True).withColumn("days_since_first_attempt", feat.days_since_first_attempt())
    merchant_cols = [c for c in merchant_features.columns if c != "merchant_id"] if merchant_features is not None else []
    last = [*ATTRIBUTES, "days_since_first_attempt", "has_url", *merchant_cols]
    features = [c for c in df.columns if c not in (*KEYS, "amount", "first_attempt_ts", *last)] + last
    return df.select(
        *[F.col(k) for k in KEYS],
        F.col("amount"),
        F.coalesce(F.col("amount").cast("double"), F.lit(0.0)).alias("txn_amount"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features],
    )


def _per_merchant(first_attempts: DataFrame, urls: DataFrame, merchant_features: DataFrame | None) -> DataFrame:
    """What a merchant's payments have in common; ``urls`` has a row for each of the merchants."""
    table = urls.select("merchant_id", "has_url").join(first_attempts, "merchant_id", "left")
    return table if merchant_features is None else table.join(merchant_features, "merchant_id", "left")


def _code(name: str, col: Column) -> Column:
    mapping, fallback = C.CODE_TABLES[name]
    return ordinal_code(col, mapping, fallback)


def merchant_feature_table(
    merchants: DataFrame,
    collapsed: DataFrame,
    decided: DataFrame,
    profile: DataFrame,
    counts: DataFrame,
    routing: DataFrame,
) -> DataFrame:
    """Onboarding, bank and shopper features of each merchant in ``merchants``.

    Joins are on unique keys (one collapsed row per application, one shopper row per
    shopper, one routing row per merchant), so the result keeps one row per merchant.
    Defaults and codes are applied after the joins. ``counts`` are roll-ups per shopper. Shopper tables are
    joined to known shopper ids only, so merchants without one never meet in a single task.
    """
    shopper_of = (
        decided.where(F.col("shopper_id").isNotNull() & (F.col("shopper_id") != ""))
        .groupBy(F.col("application_id").alias("merchant_id"))
        .agg(F.min("shopper_id").alias("shopper_id"))
    )
    shoppers = (
        shopper_of.where(~F.col("shopper_id").isin(*C.PLACEHOLDER_IDS))
        .join(profile, "shopper_id", "left").join(counts, "shopper_id", "left").drop("shopper_id")
    )
    base = (
        merchants.select("merchant_id")
        .join(collapsed.withColumnRenamed("application_id", "merchant_id"), "merchant_id", "left")
        .join(shopper_of, "merchant_id", "left")
        .join(shoppers, "merchant_id", "left")
        .join(routing.select("merchant_id", "routing_risk"), "merchant_id", "left")
    )
    d1, d2, dm = onb.list_pair(F.col("device"), empty_is_missing=False)
    t1, _, tm = onb.list_pair(F.col("ip_threat"), empty_is_missing=True)
    r1, r2, rm = onb.list_pair(F.col("region"), empty_is_missing=True)
    filled_type = onb.filled_business_type(F.col("business_type"), F.col("business_score"))
    bt_map, bt_fallback = C.CODE_TABLES["business_type"]
    profile_cols = [c for c in profile.columns if c != "shopper_id"]
    return base.select(
        "merchant_id",
        *[F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in C.ONBOARDING_NUMERIC_DEFAULTS.items()],
        *[_code(c, F.col(c)).alias(f"{c}_code") for c in (
            "phone_status", "phone_type", "phone_risk", "identity_result", "behavior_threat",
            "domain_exists", "ip_anonymous", "ip_reputation", "ip_risk", "email_advice",
        )],
        _code("ip_threat_1", t1).alias("ip_threat_1_code"),
        _code("device", d1).alias("device_1_code"),
        _code("device", d2).alias("device_2_code"),
        _code("pair_flag", dm).alias("device_match_code"),
        _code("pair_flag", tm).alias("ip_threat_match_code"),
        _code("pair_flag", rm).alias("region_match_code"),
        _code("pair_flag", onb.domestic(r1)).alias("domestic_1_code"),
        _code("pair_flag", onb.domestic(r2)).alias("domestic_2_code"),
        ordinal_code(filled_type, bt_map, bt_fallback, null_as=None).alias("business_type_code"),
        F.col("identity_result").isNotNull().cast("int").alias("has_identity_result"),
        F.col("shopper_id").isNull().cast("int").alias("shopper_missing"),
        F.coalesce(F.col("routing_risk"), F.lit(1)).alias("routing_risk"),
        *onb.risk_code_flags(base),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"shopper_{c}") for c in profile_cols],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in counts.columns if c != "shopper_id"],
    )


# Columns never fed to the model: keys and label inputs, chargeback history (it
# overlaps the label), and fixed redundant or near-constant columns.
NON_FEATURES = ("txn_id", "merchant_id", "ts", "amount", "class", "label", "side", "split", "weight")
REDUNDANT = ("shopper_region_code", "days_since_created", "shopper_total_spend")


def feature_columns(table: DataFrame) -> list[str]:
    return [
        c for c in table.columns
        if c not in NON_FEATURES and c not in REDUNDANT and not c.startswith("cb_")
    ]
