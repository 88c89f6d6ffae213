"""Run parameters, business rules and code tables.

Everything a data team may tune per run (period, as-of date, horizons,
thresholds) or per deployment (organisation ids, package names, watch
lists) lives in one frozen dataclass so that jobs stay pure functions of
``(tables, config)``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass, field

DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000

# Source package names and the source class each maps to, by exact match.
SOURCE_CLASS_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Online Paylinks", ("app.checkout.links", "links.pay-request")),
    (
        "In person",
        (
            "pos.register.android",
            "pos.terminal.core",
            "pos.manualentry",
            "partner.tablepos.connect",
            "partner.retailhub.pos",
            "pos.lodging.desk",
        ),
    ),
    ("Virtual Terminal", ("vt.console",)),
    ("Mobile", ("mobile.app.payments", "sdk.mobile.ios")),
    ("Invoicing", ("app.invoices",)),
    ("Cart Plugin", ("plugin.cartshop.payments",)),
    ("Online Store", ("store.online.checkout",)),
    ("PayButton", ("btn.paynow",)),
)
# Any source package containing this text is a cart plugin.
CART_PLUGIN_MARKER = "cartshop"
SOURCE_CLASS_OTHER = "Others"

# Presence values that are re-labelled as virtual terminal.
VIRTUAL_TERMINAL = "Virtual Terminal Not Present"
VIRTUAL_TERMINAL_ALIASES = ("Mail Telephone Order", "Invoicing")
PAYLINK_CLASS = "Online Paylinks"
# Subtype codes; anything else is 0.
SUBTYPE_CODES = {"Ecommerce": 2, "Online Paylinks": 1}

# The platform's own acquiring organisation (also gates the invoicing flag).
PLATFORM_ORG = "0b7d2f4e-1c3a-4e8b-9a51-6d2e8f0c4a17"
# Acquisition channel per organisation id, with the channel's code.
CHANNELS: tuple[tuple[str, int, tuple[str, ...]], ...] = (
    ("Platform_payments", 5, (PLATFORM_ORG,)),
    ("Direct", 4, ("5e91c0d8-7a24-4f6b-8c3e-2b9d1a7f5e60", "a3c48e1f-9b07-4d52-b6e8-1f0a7c3d9e24")),
    ("Partner_north", 3, ("7f20b9c5-3d81-4a6e-9f17-8c5e2a0b6d93", "c6e1a4d7-2f95-4b38-a0c7-5d9b3e1f8a42")),
    ("Partner_south", 2, ("e4b7c9a0-8d16-4f25-93be-0a6f1d5c7e38",)),
    ("Partner_east", 1, ("1d8f5b2a-6c43-4e09-b7a1-9e2c4f6d0b85",)),
)
CHANNEL_OTHER = ("Small_Partners", 0)

# Service-type substrings behind the four service flags.
SERVICE_STORE = "svc.store.hosted"
SERVICE_PLUGIN = "svc.cartplugin.payments"
SERVICE_STANDALONE = "svc.sa"
SERVICE_INVOICING = "svc.hub.portal"

# The platform's own account, excluded from payouts and debit attempts.
PLATFORM_ACCOUNT = "acct:platform-house"

# Text that stands for a missing id.
PLACEHOLDER_IDS = ("", "NA", "-1", "0")

# Routing numbers on the watch list (nine digits).
ROUTING_WATCHLIST = (
    "934120587", "918772046", "027415539", "961308274", "945501863", "083326190",
    "972014458", "913640725", "958273019", "036918402", "989154367", "924780531",
)

# US region codes counted as domestic: the 50 states, DC and PR.
US_REGION_CODES = (
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA", "HI", "ID", "IL", "IN",
    "IA", "KS", "KY", "LA", "ME", "MD", "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV",
    "NH", "NJ", "NM", "NY", "NC", "ND", "OH", "OK", "OR", "PA", "RI", "SC", "SD", "TN",
    "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY", "DC", "PR",
)

# Ordinal code tables: (value -> code), fallback for unseen values.
# Missing text is first replaced by 'unknown'.
CODE_TABLES: dict[str, tuple[dict[str, int], int]] = {
    "phone_status": ({"ACTIVE": 3, "unknown": 2, "NOT AVAILABLE": 1, "INACTIVE": 0}, 2),
    "phone_type": (
        {"POSSIBLE WIRELESS": 5, "LANDLINE": 4, "CABLE": 3, "POSSIBLE VOIP": 2, "PAGER": 1,
         "OTHER/UNKNOWN": 1, "unknown": 0},
        0,
    ),
    "phone_risk": ({"PASS": 3, "unknown": 2, "WARN": 1, "FAIL": 0}, 2),
    "identity_result": (
        {"approved": 4, "completed": 3, "unknown": 2, "needs_review": 1, "declined": 0, "failed": 0},
        2,
    ),
    "behavior_threat": ({"low": 3, "medium": 2, "unknown": 1, "high": 0}, 1),
    "domain_exists": ({"Yes": 2, "unknown": 1, "NotSure": 1, "GeneralError": 1, "No": 0}, 1),
    "ip_anonymous": ({"No": 2, "False": 2, "unknown": 1, "": 1, "Yes": 0}, 1),
    "ip_reputation": ({"Good": 2, "unknown": 1, "": 1, "VeryHighRisk": 0}, 1),
    "ip_risk": ({"VeryLow": 4, "Moderate": 3, "Review": 2, "unknown": 2, "": 2, "High": 1, "VeryHigh": 0}, 2),
    "email_advice": (
        {"LowerFraudRisk": 4, "ModerateFraudRisk": 3, "DataEntryReview": 2, "unknown": 1, "": 1,
         "FraudReview": 0},
        1,
    ),
    "ip_threat_1": ({"low": 3, "unknown": 2, "medium": 1, "high": 0}, 2),
    # Device kinds by screen size; both items of a pair share the codes.
    "device": ({"portablemediaplayer": 1, "smartphone": 2, "phablet": 3, "tablet": 4, "desktop": 5}, 0),
    "pair_flag": ({"1": 1, "0": 0, "unknown": 2}, 2),
    "business_type": (
        {"LLC": 1, "Corp": 1, "corp": 1, "Inc": 1, "sole_prop": 0, "Sole Proprietorship": 0,
         "SOLE_PROPRIETOR": 0},
        0,
    ),
}

# Shopper profile codes; anything else is 0.
SHOPPER_STATUS_CODES = {"Active": 4, "Registered User": 3, "Lapsed Registered User": 2, "Churned": 1}
SHOPPER_DOMESTIC_CODES = {"Domestic": 2, "International": 1}
# Product names whose presence in products_owned gives a flag (case-sensitive).
OWNED_PRODUCTS = ("Domain", "SSL", "Hosting", "Email", "MS", "Website", "DNS")

# Defaults for missing onboarding doubles.
ONBOARDING_NUMERIC_DEFAULTS = {
    "email_age": 400.0,
    "business_score": 0.0,
    "identity_score": 0.0,
    "link_score": 0.0,
    "name_similarity": 70.0,
    "completion_seconds": 0.0,
    "distraction": 0.0,
    "hesitation": 150.0,
}

ONBOARDING_DOUBLES = tuple(ONBOARDING_NUMERIC_DEFAULTS)
ONBOARDING_CATEGORIES = (
    "email_advice", "ip_risk", "ip_reputation", "business_type", "phone_type", "phone_status",
    "phone_risk", "identity_result", "behavior_threat", "domain_exists", "ip_anonymous",
)
ONBOARDING_LISTS = (
    "representative_codes", "business_codes", "ip_threat", "anonymiser", "proxy", "device", "region",
)

# Risk codes searched in the bracketed code lists.
REPRESENTATIVE_CODES = tuple(f"R{i:02d}" for i in range(1, 64))
BUSINESS_CODES = tuple(f"B{i:02d}" for i in range(1, 30))

# Labels that can make a merchant's payments positive, given debit failures.
FRAUD_LABELS = ("Fraud_1", "Fraud_2", "FRAUD", "High_risk_0", "botattack")


def utc(year: int, month: int, day: int) -> dt.datetime:
    """Midnight UTC of a date, as an aware datetime (literals then ignore the session zone)."""
    return dt.datetime(year, month, day, tzinfo=dt.timezone.utc)


@dataclass(frozen=True)
class Period:
    """Half-open UTC interval ``[start, end)``."""

    start: dt.datetime
    end: dt.datetime


@dataclass(frozen=True)
class LabelRules:
    """Thresholds of the merchant label rules."""

    high_cb_rate: float = 0.1
    bot_decline_rate: float = 0.5
    bot_min_attempts: int = 20
    debit_failure_gate: float = 0.2


@dataclass(frozen=True)
class ModelParams:
    """Boosted-tree parameters and the merchant-disjoint split design."""

    rounds: int = 176
    depth: int = 8
    learning_rate: float = 0.1488
    subsample: float = 0.7649
    seed: int = 1
    split_seed: int | str = 1729
    n_splits: int = 5
    holdout_split: int = 5
    test_fraction: float = 0.25
    threshold: float = 0.5
    max_bins: int = 32


@dataclass(frozen=True)
class Config:
    """All parameters of one run."""

    as_of: dt.date = dt.date(2023, 8, 1)
    period: Period = field(
        default_factory=lambda: Period(utc(2023, 1, 1), utc(2023, 8, 1))
    )
    # How many days before as_of a snapshot still counts as current.
    snapshot_days: int = 1
    horizons_days: tuple[int, ...] = (1, 3, 7, 14)
    # Chargebacks are loaded from this many days before the period start.
    chargeback_lookback_days: int = 18
    decline_min_amount: float = 5.0
    # Days after a payment at which its chargebacks are counted to see how complete they are.
    maturity_days: tuple[int, ...] = (30, 60, 90, 120, 180)
    label_start: dt.date = dt.date(2022, 4, 1)
    label_rules: LabelRules = field(default_factory=LabelRules)
    model: ModelParams = field(default_factory=ModelParams)
    # Width of the time buckets that split one merchant's history across tasks. Results
    # do not depend on it; narrower buckets bound the largest sorted group of a busy
    # merchant, while the per-merchant prefix pass sees at most one row per bucket.
    history_bucket_us: int = HOUR_US

    @property
    def digest(self) -> str:
        """Short name of these parameters, for folders of results that depend on them."""
        return hashlib.md5(repr(self).encode()).hexdigest()[:10]

    @property
    def snapshot_floor(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.snapshot_days)

    @property
    def label_start_ts(self) -> dt.datetime:
        return utc(self.label_start.year, self.label_start.month, self.label_start.day)

    @property
    def chargeback_floor(self) -> dt.datetime:
        return self.period.start - dt.timedelta(days=self.chargeback_lookback_days)


DEFAULT = Config()
