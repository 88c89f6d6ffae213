"""Declared schemas of the twelve raw source tables."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()
_TS = T.TimestampType()
_DATE = T.DateType()
_MONEY = T.DecimalType(18, 2)
_B = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "payments": _schema(
        ("merchant_id", _S), ("txn_id", _L), ("ts", _TS), ("amount", _MONEY), ("is_gpv", _B),
        ("party_type", _S), ("acquirer", _S), ("presence", _S), ("action", _S),
        ("processor_status", _S), ("merchant_created_ts", _TS), ("source_package", _S),
        ("service_type", _S), ("org_id", _S), ("category_code", _S), ("snap_date", _DATE),
    ),
    "tenders": _schema(
        ("txn_id", _L), ("txn_uuid", _S), ("parent_id", _S), ("region", _S), ("snap_date", _DATE),
    ),
    "accounts": _schema(("account_id", _S), ("owner_id", _S), ("owner_type", _S), ("snap_date", _DATE)),
    "payouts": _schema(
        ("payout_id", _S), ("account_id", _S), ("ts", _TS), ("amount_minor", _L),
        ("transfer_status", _S), ("snap_date", _DATE),
    ),
    "chargebacks": _schema(
        ("chargeback_id", _S), ("merchant_id", _S), ("amount_minor", _L), ("ts", _TS),
        ("original_txn_ts", _TS), ("updated_ts", _TS), ("charge_type", _S), ("snap_date", _DATE),
    ),
    "ledger": _schema(
        ("ref_id", _S), ("parent_id", _S), ("payout_id", _S), ("account_id", _S),
        ("ledger_type", _S), ("updated_ts", _TS), ("snap_date", _DATE),
    ),
    "merchants": _schema(
        ("merchant_id", _S), ("url", _S), ("payment_attr", _S), ("closing_reason", _S),
        ("closing_details", _S), ("created_ts", _TS), ("snap_date", _DATE),
    ),
    "bank_accounts": _schema(
        ("account_id", _S), ("routing_number", _S), ("account_name", _S), ("bank_name", _S),
        ("country", _S), ("created_ts", _TS), ("fingerprint", _S), ("snap_date", _DATE),
    ),
    "application_cases": _schema(
        ("case_id", _L), ("application_id", _S), ("decision_status", _S), ("intent", _S),
        ("level", _S), ("created_ts", _TS), ("snap_date", _DATE),
    ),
    "applications": _schema(
        ("prefixed_id", _S), ("shopper_id", _S), ("org_id", _S), ("intent", _S), ("level", _S),
        ("status", _S), ("created_ts", _TS), ("first_txn_ts", _TS), ("snap_date", _DATE),
    ),
    "application_vars": _schema(
        ("application_id", _S),
        *[(c, _D) for c in (
            "email_age", "business_score", "identity_score", "link_score", "name_similarity",
            "completion_seconds", "distraction", "hesitation",
        )],
        *[(c, _S) for c in (
            "email_advice", "ip_risk", "ip_reputation", "business_type", "phone_type", "phone_status",
            "phone_risk", "identity_result", "behavior_threat", "domain_exists", "ip_anonymous",
            "representative_codes", "business_codes", "ip_threat", "anonymiser", "proxy", "device",
            "region",
        )],
        ("snap_date", _DATE),
    ),
    "shoppers": _schema(
        ("shopper_id", _S), ("status", _S), ("region", _S), ("domestic", _S),
        ("total_spend", _MONEY), ("fraud_flag", _B), ("acquired_date", _DATE),
        ("products_owned", _S), ("portfolio_type", _S), ("domain_count", _L),
        ("active_products", _L),
    ),
}

SOURCE_TABLES = tuple(SOURCE_SCHEMAS)

# Key column per table for audits: the first column, except payments.
AUDIT_KEYS = {name: schema.fieldNames()[0] for name, schema in SOURCE_SCHEMAS.items()}
AUDIT_KEYS["payments"] = "txn_id"

# Event-time column checked on ingest, for the tables that have one.
EVENT_TIME_COLUMNS = {"payments": "ts", "payouts": "ts", "chargebacks": "ts"}
