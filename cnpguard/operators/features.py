"""Payment-level features of the spine: history, rates, source and channel attributes.

History families all go through :func:`cnpguard.operators.history.totals_before`, so
any subset of them is computed in one shuffle and one sorted pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cnpguard import config as C
from cnpguard.config import Config, Period
from cnpguard.operators.history import (
    Events,
    as_decimal_total,
    cents,
    from_cents,
    epoch_micros,
    event_copies,
    horizon_suffix,
    micros,
    plain_events,
    totals_before,
)
from cnpguard.operators.payments import is_card_not_present, is_successful
from cnpguard.operators.snapshots import newest_per_key


def spine_points(spine: DataFrame, *carried: Column) -> DataFrame:
    """Query points of the timeline: one per spine payment, ordered by ``(ts, txn_id)``."""
    return spine.select("merchant_id", "txn_id", "ts", micros("ts").alias("us"), F.col("txn_id").alias("tie"), *carried)


def _names(stem: str, horizons: Sequence[int], lifetime: bool = False) -> list[str]:
    out = [f"{stem}_lifetime"] if lifetime else []
    return out + [f"{stem}_{horizon_suffix(n)}" for n in horizons]


# ---- event families -------------------------------------------------------------

def lifetime_gpv_events(current: DataFrame) -> Events:
    """All successful payments, any presence, ordered by ``(ts, txn_id)``."""
    ok = current.where(is_successful())
    return plain_events(
        ok,
        "merchant_id",
        micros("ts"),
        {
            "lifetime_gpv_amount": cents(F.col("amount")),
            "_lifetime_gpv_amounts": F.col("amount").isNotNull().cast("long"),
            "lifetime_gpv_count": F.lit(1).cast("long"),
        },
        tie=F.col("txn_id"),
    )


LIFETIME_GPV_MEASURES = ["lifetime_gpv_amount", "_lifetime_gpv_amounts", "lifetime_gpv_count"]


def rolling_gpv_events(current: DataFrame, cfg: Config) -> Events:
    """Successful card-not-present payments at any time, strictly earlier in time."""
    cnp = current.where(is_successful() & is_card_not_present())
    return event_copies(
        cnp, "merchant_id", micros("ts"),
        {"gpv_amount": cents(F.col("amount")), "gpv_count": F.lit(1).cast("long")},
        cfg.horizons_days, lifetime=False,
    )


def rolling_gpv_measures(cfg: Config) -> list[str]:
    return _names("gpv_amount", cfg.horizons_days) + _names("gpv_count", cfg.horizons_days)


def decline_events(declines: DataFrame, cfg: Config) -> Events:
    return event_copies(
        declines, "merchant_id", micros("ts"),
        {"decline_amount": cents(F.col("amount")), "decline_count": F.lit(1).cast("long")},
        cfg.horizons_days, lifetime=True,
    )


def decline_measures(cfg: Config) -> list[str]:
    return _names("decline_amount", cfg.horizons_days, True) + _names("decline_count", cfg.horizons_days, True)


def chargeback_events(chargebacks: DataFrame, cfg: Config) -> Events:
    return event_copies(
        chargebacks, "merchant_id", micros("ts"),
        {"cb_amount": cents(F.col("amount")), "cb_count": F.lit(1).cast("long")},
        cfg.horizons_days, lifetime=False,
    )


def chargeback_measures(cfg: Config) -> list[str]:
    return _names("cb_amount", cfg.horizons_days) + _names("cb_count", cfg.horizons_days)


def payout_events(payouts: DataFrame) -> Events:
    return plain_events(
        payouts, "merchant_id", micros("ts"),
        {"payout_amount_lifetime": cents(F.col("amount")), "payout_count_lifetime": F.lit(1).cast("long")},
    )


PAYOUT_MEASURES = ["payout_amount_lifetime", "payout_count_lifetime"]


def bank_account_events(bank_accounts: DataFrame) -> Events:
    """First sighting of each (merchant, fingerprint): its earliest non-null creation time."""
    firsts = (
        bank_accounts.where(F.col("fingerprint").isNotNull() & F.col("created_ts").isNotNull())
        .groupBy("merchant_id", "fingerprint")
        .agg(F.min("created_ts").alias("created_ts"))
    )
    return plain_events(firsts, "merchant_id", micros("created_ts"),
                        {"bank_account_count": F.lit(1).cast("long")})


BANK_MEASURES = ["bank_account_count"]


# ---- feature tables ---------------------------------------------------------------

def _run(spine: DataFrame, events: list[Events], measures: list[str], cfg: Config) -> DataFrame:
    return totals_before(spine_points(spine), events, measures, bucket_us=cfg.history_bucket_us)


def _finish(df: DataFrame, amounts: list[str], counts: list[str], extra: Sequence[Column] = (),
            more: Sequence[Column] = ()) -> DataFrame:
    return df.select(
        "merchant_id", "txn_id",
        *extra,
        *[as_decimal_total(a) for a in amounts],
        *[F.col(c).cast("long").alias(c) for c in counts],
        *more,
    )


def lifetime_gpv(current: DataFrame, spine: DataFrame, cfg: Config) -> DataFrame:
    """Successful volume and count strictly before each spine payment in ``(ts, txn_id)`` order."""
    out = _run(spine, [lifetime_gpv_events(current)], LIFETIME_GPV_MEASURES, cfg)
    return out.select(
        "merchant_id", "txn_id", "ts",
        F.when(F.col("_lifetime_gpv_amounts") > 0, from_cents(F.col("lifetime_gpv_amount")))
        .alias("lifetime_gpv_amount"),
        F.col("lifetime_gpv_count").cast("long").alias("lifetime_gpv_count"),
    )


def rolling_gpv_features(current: DataFrame, spine: DataFrame, cfg: Config) -> DataFrame:
    out = _run(spine, [rolling_gpv_events(current, cfg)], rolling_gpv_measures(cfg), cfg)
    h = cfg.horizons_days
    return _finish(out, _names("gpv_amount", h), _names("gpv_count", h))


def decline_history_features(declines: DataFrame, spine: DataFrame, cfg: Config) -> DataFrame:
    out = _run(spine, [decline_events(declines, cfg)], decline_measures(cfg), cfg)
    h = cfg.horizons_days
    cols = ["decline_amount_lifetime", "decline_count_lifetime"]
    out = _finish(out, ["decline_amount_lifetime"] + _names("decline_amount", h),
                  ["decline_count_lifetime"] + _names("decline_count", h))
    return out.select("merchant_id", "txn_id", *cols, *_names("decline_amount", h), *_names("decline_count", h))


def chargeback_history_features(chargebacks: DataFrame, spine: DataFrame, cfg: Config) -> DataFrame:
    out = _run(spine, [chargeback_events(chargebacks, cfg)], chargeback_measures(cfg), cfg)
    h = cfg.horizons_days
    return _finish(out, _names("cb_amount", h), _names("cb_count", h))


def payout_history_features(payouts: DataFrame, spine: DataFrame, cfg: Config) -> DataFrame:
    out = _run(spine, [payout_events(payouts)], PAYOUT_MEASURES, cfg)
    return _finish(out, ["payout_amount_lifetime"], ["payout_count_lifetime"])


def bank_account_history(bank_accounts: DataFrame, spine: DataFrame, cfg: Config) -> DataFrame:
    out = _run(spine, [bank_account_events(bank_accounts)], BANK_MEASURES, cfg)
    return _finish(out, [], ["bank_account_count"])


def all_history_features(
    current: DataFrame,
    spine: DataFrame,
    declines: DataFrame,
    chargebacks: DataFrame | None,
    payouts: DataFrame | None,
    bank_accounts: DataFrame | None,
    cfg: Config,
    period: Period | None = None,
    carried: Sequence[Column] = (),
    beside: DataFrame | None = None,
) -> DataFrame:
    """Every history family of the spine in one shuffle and one sorted pass; families given as None are left out.

    All spine payments lie in ``period``, by default that of ``cfg``. Columns of the spine in ``carried``, and those
    of ``beside``, a table with one row per merchant, come with each payment, after its history.
    """
    h = cfg.horizons_days
    events = [lifetime_gpv_events(current), rolling_gpv_events(current, cfg), decline_events(declines, cfg)]
    measures = LIFETIME_GPV_MEASURES + rolling_gpv_measures(cfg) + decline_measures(cfg)
    amounts = _names("gpv_amount", h) + _names("decline_amount", h, lifetime=True)
    counts = ["lifetime_gpv_count"] + _names("gpv_count", h) + _names("decline_count", h, lifetime=True)
    if chargebacks is not None:
        events.append(chargeback_events(chargebacks, cfg))
        measures += chargeback_measures(cfg)
        amounts += _names("cb_amount", h)
        counts += _names("cb_count", h)
    if payouts is not None:
        events.append(payout_events(payouts))
        measures += PAYOUT_MEASURES
        amounts.append("payout_amount_lifetime")
        counts.append("payout_count_lifetime")
    if bank_accounts is not None:
        events.append(bank_account_events(bank_accounts))
        measures += BANK_MEASURES
        counts += BANK_MEASURES
    period = period or cfg.period
    points = spine_points(spine, *([F.struct(*carried).alias("_carried")] if carried else []))
    out = totals_before(points, events, measures, bucket_us=cfg.history_bucket_us, beside=beside,
                        within=(epoch_micros(period.start), epoch_micros(period.end)))
    lifetime_amount = (
        F.when(F.col("_lifetime_gpv_amounts") > 0, from_cents(F.col("lifetime_gpv_amount")))
        .alias("lifetime_gpv_amount")
    )
    more = [F.col("_carried.*")] if carried else []
    more += [F.col(c) for c in beside.columns if c != "merchant_id"] if beside is not None else []
    return _finish(out, amounts, counts, extra=[F.col("ts"), lifetime_amount], more=more)


# ---- rates ---------------------------------------------------------------------------

def _pct(num: Column, den: Column) -> Column:
    """``100 * num / den`` as a double, null for a zero denominator."""
    return F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))


def history_rate_features(features: DataFrame, cfg: Config, keep: bool = False) -> DataFrame:
    """Decline and chargeback rates in percent from history sums and counts (missing as 0).

    With ``keep`` the history columns stay beside the rates (no self-join needed).

    Decline rates: ``100 * declines / (declines + GPV)``, 0 when there are no declines.
    Chargeback rates: ``100 * chargebacks / lifetime GPV``, 0 with no chargebacks and
    null when chargebacks are positive over a zero denominator.
    """
    h = [horizon_suffix(n) for n in cfg.horizons_days]

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0))

    gpv_amount = {"lifetime": "lifetime_gpv_amount", **{x: f"gpv_amount_{x}" for x in h}}
    gpv_count = {"lifetime": "lifetime_gpv_count", **{x: f"gpv_count_{x}" for x in h}}
    cols = []
    for kind, gpv in (("amount", gpv_amount), ("count", gpv_count)):
        for x in ["lifetime", *h]:
            d = z(f"decline_{kind}_{x}")
            cols.append(
                F.when(d == 0, F.lit(0.0)).otherwise(_pct(d, d + z(gpv[x])))
                .alias(f"decline_rate_{kind}_{x}")
            )
    for kind, den in (("amount", "lifetime_gpv_amount"), ("count", "lifetime_gpv_count")):
        for x in h:
            cb = z(f"cb_{kind}_{x}")
            cols.append(F.when(cb == 0, F.lit(0.0)).otherwise(_pct(cb, z(den))).alias(f"cb_rate_{kind}_{x}"))
    return features.select("*" if keep else "txn_id", *cols)


# ---- payment attributes -------------------------------------------------------------

def source_class(col: Column) -> Column:
    """Source class of a source package by exact match, with cart-plugin text by substring."""
    expr = None
    for name, packages in C.SOURCE_CLASS_RULES:
        cond = col.isin(*packages)
        if name == "Cart Plugin":
            cond = cond | col.contains(C.CART_PLUGIN_MARKER)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(C.SOURCE_CLASS_OTHER))


def normalised_subtype(presence: Column, klass: Column) -> Column:
    """Mail/phone order and invoicing become virtual terminal; a pay-link source overrides all."""
    base = F.when(presence.isin(*C.VIRTUAL_TERMINAL_ALIASES), F.lit(C.VIRTUAL_TERMINAL)).otherwise(presence)
    return F.when(klass == C.PAYLINK_CLASS, F.lit(C.PAYLINK_CLASS)).otherwise(base)


def subtype_code(subtype: Column) -> Column:
    expr = None
    for name, code in C.SUBTYPE_CODES.items():
        expr = F.when(subtype == name, F.lit(code)) if expr is None else expr.when(subtype == name, F.lit(code))
    return F.coalesce(expr, F.lit(0)).cast("int")


def spine_current_rows(current: DataFrame, spine: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Columns of each spine payment's current row (both frames are keyed by ``txn_id``)."""
    return spine.select("txn_id", "merchant_id").join(
        current.select("txn_id", *[c for c in columns if c not in ("txn_id", "merchant_id")]), "txn_id", "left"
    )


def payment_source_class(current: DataFrame, spine: DataFrame) -> DataFrame:
    rows = spine_current_rows(current, spine, ["presence", "source_package"])
    klass = source_class(F.col("source_package"))
    return (
        rows.withColumn("source_class", klass)
        .withColumn("subtype", normalised_subtype(F.col("presence"), F.col("source_class")))
        .select("txn_id", "merchant_id", "source_package", "source_class", "subtype",
                subtype_code(F.col("subtype")).alias("subtype_code"))
    )


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def channel_of(org: Column) -> tuple[Column, Column]:
    name_expr = code_expr = None
    for name, code, orgs in C.CHANNELS:
        cond = org.isin(*orgs)
        name_expr = F.when(cond, F.lit(name)) if name_expr is None else name_expr.when(cond, F.lit(name))
        code_expr = F.when(cond, F.lit(code)) if code_expr is None else code_expr.when(cond, F.lit(code))
    other_name, other_code = C.CHANNEL_OTHER
    return name_expr.otherwise(F.lit(other_name)), code_expr.otherwise(F.lit(other_code)).cast("int")


def payment_channel_flags(current: DataFrame, spine: DataFrame) -> DataFrame:
    rows = spine_current_rows(current, spine, ["service_type", "org_id", "category_code"])
    svc, org = F.col("service_type"), F.col("org_id")
    channel, code = channel_of(org)
    return rows.select(
        "txn_id",
        _flag(svc.contains(C.SERVICE_STORE)).alias("store_flag"),
        _flag(svc.contains(C.SERVICE_PLUGIN)).alias("plugin_flag"),
        _flag(svc.isNull() | svc.contains(C.SERVICE_STANDALONE)).alias("standalone_flag"),
        _flag(svc.contains(C.SERVICE_INVOICING) & (org == C.PLATFORM_ORG)).alias("invoicing_flag"),
        "org_id",
        channel.alias("channel"),
        code.alias("channel_code"),
        "category_code",
    )


def elapsed_days(ts: Column, since_created: Column, first_attempt: Column) -> tuple[Column, Column]:
    """Fractional days since merchant creation (may be negative) and since the first attempt (>= 0)."""
    day = F.lit(float(C.DAY_US))
    created = (micros(ts) - micros(since_created)).cast("double") / day
    first = (micros(ts) - micros(first_attempt)).cast("double") / day
    return created, F.when(first.isNull() | (first < 0), F.lit(0.0)).otherwise(first)


def elapsed_day_features(current: DataFrame, spine: DataFrame, first_attempts: DataFrame) -> DataFrame:
    rows = spine.select("txn_id", "merchant_id", "ts").join(
        current.select("txn_id", "merchant_created_ts"), "txn_id", "left"
    ).join(first_attempts, "merchant_id", "left")
    created, first = elapsed_days(F.col("ts"), F.col("merchant_created_ts"), F.col("first_attempt_ts"))
    return rows.select(
        "txn_id", "merchant_id", created.alias("days_since_created"), first.alias("days_since_first_attempt")
    )


# Columns of a payment's current row that its attributes come from.
ATTRIBUTE_SOURCES = ("presence", "source_package", "service_type", "org_id", "merchant_created_ts")


def row_attributes() -> list[Column]:
    """Subtype, channel, service flags and days since merchant creation, from ``ts`` and ``ATTRIBUTE_SOURCES``.

    An unknown creation date gives 0 days, as the model table has no missing numbers.
    """
    svc, org = F.col("service_type"), F.col("org_id")
    channel, channel_code = channel_of(org)
    created, _ = elapsed_days(F.col("ts"), F.col("merchant_created_ts"), F.lit(None).cast("timestamp"))
    klass = source_class(F.col("source_package"))
    subtype = normalised_subtype(F.col("presence"), klass)
    return [
        klass.alias("source_class"),
        subtype.alias("subtype"),
        subtype_code(subtype).alias("subtype_code"),
        _flag(svc.contains(C.SERVICE_STORE)).alias("store_flag"),
        _flag(svc.contains(C.SERVICE_PLUGIN)).alias("plugin_flag"),
        _flag(svc.isNull() | svc.contains(C.SERVICE_STANDALONE)).alias("standalone_flag"),
        _flag(svc.contains(C.SERVICE_INVOICING) & (org == C.PLATFORM_ORG)).alias("invoicing_flag"),
        channel.alias("channel"),
        channel_code.alias("channel_code"),
        F.coalesce(created, F.lit(0.0)).alias("days_since_created"),
    ]


def days_since_first_attempt() -> Column:
    _, first = elapsed_days(F.col("ts"), F.col("ts"), F.col("first_attempt_ts"))
    return first.alias("days_since_first_attempt")


def payment_attributes(current: DataFrame, spine: DataFrame, first_attempts: DataFrame) -> DataFrame:
    """Subtype, channel, service flags and elapsed days of each spine payment, in one join."""
    rows = spine.select("txn_id", "merchant_id", "ts").join(
        current.select("txn_id", *ATTRIBUTE_SOURCES), "txn_id", "left",
    ).join(first_attempts, "merchant_id", "left")
    return rows.select("txn_id", "merchant_id", *row_attributes(), days_since_first_attempt())


# ---- other event tables --------------------------------------------------------------

def latest_chargebacks(chargebacks: DataFrame, cfg: Config) -> DataFrame:
    """Newest version of each recent 'CHARGEBACKS' chargeback, as positive dollars.

    The type and date filter comes first, so a newer version of another type is ignored.
    """
    recent = chargebacks.where(
        (F.col("snap_date") >= F.lit(cfg.snapshot_floor))
        & (F.col("charge_type") == "CHARGEBACKS")
        & (F.col("ts") >= F.lit(cfg.chargeback_floor))
    )
    newest = newest_per_key(
        recent, ["chargeback_id"], [F.col("updated_ts").desc_nulls_last(), F.col("amount_minor").asc()]
    )
    return newest.select(
        "merchant_id", "chargeback_id", "ts", minor_to_major(F.col("amount_minor"), -1).alias("amount")
    )


def minor_to_major(col: Column, sign: int = 1) -> Column:
    """Exact dollars from integer cents (``sign`` -1 flips chargeback debits to positive)."""
    return ((col * F.lit(sign)).cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")
