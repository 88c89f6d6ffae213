"""Shared, lazily built intermediate tables of one run.

A job asks the context for what it needs (current payments, the spine, label totals,
...). Each intermediate is defined once as a lazy DataFrame, so a job that needs
several of them builds one plan, and Spark reuses identical exchanges inside it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnpguard import config as C
from cnpguard.config import DEFAULT, Config
from cnpguard.operators import features as feat
from cnpguard.operators import labels as lab
from cnpguard.operators import merchants as mer
from cnpguard.operators import payments as pay
from cnpguard.session import configure
from cnpguard.sources.tables import SourceTables, write_and_reload


class RunContext:
    """Source tables of one folder plus the intermediate tables derived from them."""

    def __init__(self, spark: SparkSession, source_dir: str, cfg: Config = DEFAULT):
        self.spark = configure(spark)
        self.source_dir = source_dir
        self.cfg = cfg
        self.t = SourceTables(spark, source_dir)

    # ---- payments ----
    @cached_property
    def current(self) -> DataFrame:
        return pay.current_payments(self.t.payments, self.cfg)

    @cached_property
    def spine(self) -> DataFrame:
        return pay.build_spine(self.current, self.t.tenders, self.cfg)

    def stored_spine(self) -> DataFrame:
        """Write the spine table to the warehouse and read it back."""
        return write_and_reload(self.spine, "payment_spine")

    @cached_property
    def detailed_spine(self) -> DataFrame:
        """The spine with the columns that payment attributes come from."""
        return self.spine.join(self.current.select("txn_id", *feat.ATTRIBUTE_SOURCES), "txn_id", "left")

    def materialise(self) -> RunContext:
        """Write current payments and the spine once and read them back.

        Wide jobs use both in many branches; reading the written tables (with column
        pruning) replaces re-running the snapshot window and the tender join in each.
        Tenders are joined while payments still lie by ``txn_id``, so the spine is a
        plain selection of the written payments. It has no tender uuids, as no feature needs them.
        """
        marked = write_and_reload(pay.with_root_mark(self.current, self.t.tenders), "current_payments")
        self.current = marked.drop("has_root")
        self.detailed_spine = write_and_reload(pay.marked_spine(marked, self.cfg, *feat.ATTRIBUTE_SOURCES), "payment_spine")
        self.spine = self.detailed_spine.drop(*feat.ATTRIBUTE_SOURCES)
        return self

    @cached_property
    def declines(self) -> DataFrame:
        return pay.declined_payments(self.current, self.spine, self.cfg)

    @cached_property
    def first_attempts(self) -> DataFrame:
        return pay.first_attempt(self.current, self.spine, self.cfg)

    @cached_property
    def history_chargebacks(self) -> DataFrame:
        return feat.latest_chargebacks(self.t.chargebacks, self.cfg)

    @cached_property
    def payouts(self) -> DataFrame:
        return mer.merchant_payouts(self.t.payouts, self.t.accounts, self.spine)

    @cached_property
    def bank_accounts(self) -> DataFrame:
        return mer.merchant_bank_accounts(self.t.bank_accounts, self.t.accounts)

    # ---- labels ----
    @cached_property
    def gpv_status(self) -> DataFrame:
        return mer.merchant_gpv_status(self.current, self.t.merchants, self.cfg)

    @cached_property
    def cb_totals(self) -> DataFrame:
        return lab.merchant_chargeback_totals(self.t.chargebacks, self.cfg)

    @cached_property
    def debit_status(self) -> DataFrame:
        return lab.chargeback_debit_status(self.t.chargebacks, self.t.ledger, self.t.payouts, self.cfg)

    @cached_property
    def loss_totals(self) -> DataFrame:
        return lab.merchant_loss_totals(self.debit_status)

    @cached_property
    def decline_totals(self) -> DataFrame:
        return mer.merchant_decline_totals(self.current, self.cfg)

    @cached_property
    def closures(self) -> DataFrame:
        return mer.merchant_closures(self.t.merchants, self.gpv_status, self.cfg)

    @cached_property
    def risk_rates(self) -> DataFrame:
        return lab.merchant_risk_rates(
            self.gpv_status, self.cb_totals, self.loss_totals, self.decline_totals, self.closures
        )

    @cached_property
    def labels(self) -> DataFrame:
        return lab.merchant_labels(self.risk_rates, self.cfg.label_rules)

    @cached_property
    def targets(self) -> DataFrame:
        return lab.payment_targets(self.spine, self.risk_rates, self.cfg.label_rules)

    @cached_property
    def source_class(self) -> DataFrame:
        return feat.payment_source_class(self.current, self.spine)

    @cached_property
    def model_population(self) -> DataFrame:
        return (
            self.targets.join(self.source_class.select("txn_id", "subtype_code"), "txn_id", "inner")
            .where(F.col("subtype_code") != C.SUBTYPE_CODES["Ecommerce"])
            .select("txn_id", "merchant_id", "ts", "amount", "class", "subtype_code")
        )
