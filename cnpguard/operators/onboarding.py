"""Onboarding and shopper attributes at merchant grain.

Applications carry many sparse variable rows; they are collapsed per application
with one aggregate, then decoded column-wise in single ``select``s (never a
``withColumn`` loop), so the wide plans stay one projection each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cnpguard import config as C
from cnpguard.functions.text import clean_list, list_head, list_pair, ordinal_code, substring_flags
from cnpguard.operators.snapshots import latest_snapshot, newest_per_key

APP_VAR_COLUMNS = C.ONBOARDING_DOUBLES + C.ONBOARDING_CATEGORIES + C.ONBOARDING_LISTS


def collapse_application_vars(app_vars: DataFrame) -> DataFrame:
    """One row per application of its largest non-null values (code-point order for text)."""
    return latest_snapshot(app_vars).groupBy("application_id").agg(
        *[F.max(c).alias(c) for c in APP_VAR_COLUMNS]
    )


def decided_applications(cases: DataFrame, applications: DataFrame) -> DataFrame:
    """Decided full business-creation cases with their application's shopper.

    Applications are joined on the id cut from the 9th character of ``prefixed_id``;
    with several matches, the newest application (then the smallest shopper id) wins.
    """
    decided = latest_snapshot(cases).where(
        F.col("decision_status").isNotNull()
        & (F.col("decision_status") != "PENDING")
        & (F.col("intent") == "CREATE_BUSINESS")
        & (F.col("level") == "FULL")
    ).select("case_id", "application_id", "decision_status")
    apps = latest_snapshot(applications).where(F.col("intent") == "CREATE_BUSINESS").select(
        F.substring(F.col("prefixed_id"), 9, 1 << 30).alias("application_id"),
        "shopper_id", "org_id", "first_txn_ts", F.col("created_ts").alias("_app_created"),
    )
    joined = decided.join(apps, "application_id", "left")
    best = newest_per_key(
        joined, ["case_id"], [F.col("_app_created").desc_nulls_last(), F.col("shopper_id").asc_nulls_last()]
    )
    return best.select("case_id", "application_id", "decision_status", "shopper_id", "org_id", "first_txn_ts")


def device_threat_pairs(collapsed: DataFrame) -> DataFrame:
    d1, d2, dm = list_pair(F.col("device"), empty_is_missing=False)
    t1, t2, tm = list_pair(F.col("ip_threat"), empty_is_missing=True)
    return collapsed.select(
        "application_id",
        d1.alias("device_1"), d2.alias("device_2"), dm.alias("device_match"),
        t1.alias("ip_threat_1"), t2.alias("ip_threat_2"), tm.alias("ip_threat_match"),
    )


def domestic(item: Column) -> Column:
    return (
        F.when(item == "unknown", F.lit("unknown"))
        .when(item.isin(*C.US_REGION_CODES), F.lit("1"))
        .otherwise(F.lit("0"))
    )


def region_pairs(collapsed: DataFrame) -> DataFrame:
    r1, r2, rm = list_pair(F.col("region"), empty_is_missing=True)
    return collapsed.select(
        "application_id", r1.alias("region_1"), r2.alias("region_2"), rm.alias("region_match"),
        domestic(r1).alias("domestic_1"), domestic(r2).alias("domestic_2"),
    )


def list_heads(collapsed: DataFrame) -> DataFrame:
    return collapsed.select(
        "application_id", list_head(F.col("proxy")).alias("proxy_1"),
        list_head(F.col("anonymiser")).alias("anonymiser_1"),
    )


def _code(name: str, col: Column | None = None) -> Column:
    mapping, fallback = C.CODE_TABLES[name]
    return ordinal_code(col if col is not None else F.col(name), mapping, fallback)


def phone_identity_codes(collapsed: DataFrame) -> DataFrame:
    return collapsed.select(
        "application_id",
        _code("phone_status").alias("phone_status_code"),
        _code("phone_type").alias("phone_type_code"),
        _code("phone_risk").alias("phone_risk_code"),
        _code("identity_result").alias("identity_result_code"),
        _code("behavior_threat").alias("behavior_threat_code"),
        F.col("identity_result").isNotNull().cast("int").alias("has_identity_result"),
    )


def ip_email_codes(collapsed: DataFrame) -> DataFrame:
    t1, _, _ = list_pair(F.col("ip_threat"), empty_is_missing=True)
    return collapsed.select(
        "application_id",
        _code("domain_exists").alias("domain_exists_code"),
        _code("ip_anonymous").alias("ip_anonymous_code"),
        _code("ip_reputation").alias("ip_reputation_code"),
        _code("ip_risk").alias("ip_risk_code"),
        _code("email_advice").alias("email_advice_code"),
        _code("ip_threat_1", t1).alias("ip_threat_1_code"),
    )


def filled_business_type(kind: Column, score: Column) -> Column:
    """A missing legal type becomes 'corp' with a positive verification score, else 'sole_prop'."""
    return F.coalesce(kind, F.when(score > 0, F.lit("corp")).otherwise(F.lit("sole_prop")))


def business_type_code(collapsed: DataFrame) -> DataFrame:
    filled = filled_business_type(F.col("business_type"), F.col("business_score"))
    mapping, fallback = C.CODE_TABLES["business_type"]
    return collapsed.select(
        "application_id",
        filled.alias("business_type_filled"),
        ordinal_code(filled, mapping, fallback, null_as=None).alias("business_type_code"),
    )


def onboarding_numeric_defaults(collapsed: DataFrame) -> DataFrame:
    return collapsed.select(
        "application_id",
        *[F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in C.ONBOARDING_NUMERIC_DEFAULTS.items()],
    )


def risk_code_flags(collapsed: DataFrame) -> list[Column]:
    """One case-sensitive 0/1 flag per representative and business risk code.

    The list text is cleaned of brackets, quotes and spaces first, as for the other
    list-encoded variables; null text gives 0.
    """
    rep = substring_flags(clean_list(F.col("representative_codes")), C.REPRESENTATIVE_CODES,
                          [f"rep_code_{c.lower()}" for c in C.REPRESENTATIVE_CODES], case_insensitive=False)
    bus = substring_flags(clean_list(F.col("business_codes")), C.BUSINESS_CODES,
                          [f"biz_code_{c.lower()}" for c in C.BUSINESS_CODES], case_insensitive=False)
    return rep + bus


def shopper_profile(shoppers: DataFrame, as_of_year: int) -> DataFrame:
    """One profile row per shopper: ownership flags, tenure and encoded categories.

    Distinct rows sharing an id: the newest acquisition date wins, then the greatest
    spend, then the smallest status.
    """
    best = newest_per_key(
        shoppers,
        ["shopper_id"],
        [F.col("acquired_date").desc_nulls_last(), F.col("total_spend").desc_nulls_last(),
         F.col("status").asc_nulls_last()],
    )
    flags = substring_flags(F.col("products_owned"), C.OWNED_PRODUCTS,
                            [f"{p.lower()}_flag" for p in C.OWNED_PRODUCTS], case_insensitive=False)
    return best.select(
        "shopper_id",
        *flags,
        (F.lit(as_of_year) - F.year("acquired_date")).cast("int").alias("tenure_years"),
        ordinal_code(F.col("status"), C.SHOPPER_STATUS_CODES, 0, null_as=None).alias("status_code"),
        F.when(F.col("region") == "United States", 2).when(F.col("region").isNotNull(), 1).otherwise(0)
        .cast("int").alias("region_code"),
        ordinal_code(F.col("domestic"), C.SHOPPER_DOMESTIC_CODES, 0, null_as=None).alias("domestic_code"),
        F.when(F.col("fraud_flag").isNull(), 1).when(F.col("fraud_flag"), 0).otherwise(2)
        .cast("int").alias("fraud_flag_code"),
        "total_spend",
    )


def merchant_presence_flags(
    spine_merchants: DataFrame, urls: DataFrame, collapsed: DataFrame, decided: DataFrame
) -> DataFrame:
    """Per spine merchant: has a URL, has an identity-check result, has no linked shopper."""
    identity = collapsed.where(F.col("identity_result").isNotNull()).select(
        F.col("application_id").alias("merchant_id")
    ).withColumn("_identity", F.lit(1))
    shopper = (
        decided.where(F.col("shopper_id").isNotNull() & (F.col("shopper_id") != ""))
        .select(F.col("application_id").alias("merchant_id"))
        .distinct()
        .withColumn("_shopper", F.lit(1))
    )
    return (
        spine_merchants.join(urls.select("merchant_id", "has_url"), "merchant_id", "left")
        .join(identity, "merchant_id", "left")
        .join(shopper, "merchant_id", "left")
        .select(
            "merchant_id",
            F.coalesce(F.col("has_url"), F.lit(0)).cast("int").alias("has_url"),
            F.coalesce(F.col("_identity"), F.lit(0)).cast("int").alias("has_identity_result"),
            F.when(F.col("_shopper").isNull(), 1).otherwise(0).cast("int").alias("shopper_missing"),
        )
    )
