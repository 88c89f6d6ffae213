"""Feature tables, splits, training, scoring and evaluation of the fraud classifier."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cnpguard import config as C
from cnpguard.config import DEFAULT, Config, ModelParams, utc
from cnpguard.operators import drift, reviews
from cnpguard.operators import feature_table as ft
from cnpguard.operators import features as feat
from cnpguard.operators import labels as lab
from cnpguard.operators import merchants as mer
from cnpguard.operators import metrics as met
from cnpguard.operators import model as mdl
from cnpguard.operators import onboarding as onb
from cnpguard.operators.calibration import calibrate
from cnpguard.operators.payments import in_period, is_successful, spine_merchants
from cnpguard.plans.context import RunContext
from cnpguard.plans.label_jobs import linked_merchants
from cnpguard.plans.shopper_jobs import shopper_counts
from cnpguard.sources.tables import dataset_path, path_exists, write_and_reload, write_table

MODEL_NAME = "fraud_classifier"
TUNED_MODEL_NAME = "tuned_fraud_classifier"

# Settings that tuning tries beside the configured one: shallower trees, and larger steps with fewer rounds.
ALTERNATIVES = ({"depth": 5}, {"learning_rate": 0.3}, {"depth": 5, "learning_rate": 0.3})


def build_payment_features(ctx: RunContext, spine: DataFrame | None = None, merchant_features: DataFrame | None = None) -> DataFrame:
    """Payment features of ``spine``, rows of the context's detailed spine, beside those of their merchants if given."""
    spine = spine if spine is not None else ctx.detailed_spine
    cfg = ctx.cfg
    return ft.payment_feature_table(
        ctx.current, spine, ctx.declines, ctx.history_chargebacks, ctx.payouts, ctx.bank_accounts,
        ctx.first_attempts, mer.merchant_urls(ctx.t.merchants, spine, cfg), cfg, merchant_features,
    )


def build_merchant_features(ctx: RunContext, spine: DataFrame) -> DataFrame:
    return ft.merchant_feature_table(
        spine_merchants(spine),
        onb.collapse_application_vars(ctx.t.application_vars),
        onb.decided_applications(ctx.t.application_cases, ctx.t.applications),
        onb.shopper_profile(ctx.t.shoppers, ctx.cfg.as_of.year),
        shopper_counts(ctx.spark, ctx.source_dir),
        mer.routing_risk(ctx.bank_accounts),
    )


def build_full_features(ctx: RunContext, spine: DataFrame | None = None) -> DataFrame:
    spine = spine if spine is not None else ctx.detailed_spine
    return build_payment_features(ctx, spine, build_merchant_features(ctx, spine))


def build_classed_features(ctx: RunContext) -> DataFrame:
    """All features of the spine with the class of each payment, which is that of its merchant."""
    merchants = build_merchant_features(ctx, ctx.spine)
    classes = lab.merchant_classes(spine_merchants(ctx.spine), ctx.risk_rates, ctx.cfg.label_rules)
    full = build_payment_features(ctx, merchant_features=merchants.join(classes, "merchant_id", "left"))
    return full.withColumn("class", F.col("class").cast("int"))


def _in_model_population(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("subtype_code") != C.SUBTYPE_CODES["Ecommerce"])


def merchant_feature_table(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Onboarding, bank and shopper features of each spine merchant, before they are joined to payments."""
    ctx = RunContext(spark, source_dir, cfg)
    return build_merchant_features(ctx, ctx.spine)


def payment_feature_table(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """All payment-level features of the spine, defaults filled, written as a table."""
    ctx = RunContext(spark, source_dir, cfg).materialise()
    return write_and_reload(build_payment_features(ctx), "payment_features")


def full_feature_table(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Payment features with onboarding, bank and shopper features, written as the model table."""
    ctx = RunContext(spark, source_dir, cfg).materialise()
    return write_and_reload(build_full_features(ctx), "model_features")


def feature_matrix(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Model population rows with the numeric feature vector and the class."""
    ctx = RunContext(spark, source_dir, cfg).materialise()
    rows = _in_model_population(build_classed_features(ctx))
    cols = ft.feature_columns(rows)
    assembler = VectorAssembler(inputCols=cols, outputCol="features")
    return assembler.transform(rows).select("txn_id", "merchant_id", "features", "class")


def _numeric(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema if isinstance(f.dataType, T.NumericType) and f.name != "txn_id"]


def feature_drift(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT,
                  since: dt.datetime = utc(2023, 7, 1)) -> DataFrame:
    """Stability index of each model feature: spine payments from ``since`` on against those before.

    Merchant features are counted per merchant, weighted by its payments, so they are never
    copied to every payment.
    """
    ctx = RunContext(spark, source_dir, cfg).materialise()
    sides = {"_base": (F.col("ts") < F.lit(since)).cast("long"), "_current": (F.col("ts") >= F.lit(since)).cast("long")}
    payments = feat.all_history_features(
        ctx.current, ctx.detailed_spine.select("*", *feat.row_attributes()), ctx.declines, None, ctx.payouts, ctx.bank_accounts, cfg,
        carried=[F.col(c) for c in ("amount", *ft.ATTRIBUTES)], beside=ctx.first_attempts,
    ).withColumns({"days_since_first_attempt": feat.days_since_first_attempt(), **sides})
    weights = ctx.spine.withColumns(sides).groupBy("merchant_id").agg(*[F.sum(c).alias(c) for c in sides])
    merchants = build_merchant_features(ctx, ctx.spine)
    own = [c for c in _numeric(payments) if c not in sides]
    counts = drift.value_counts(payments, own, *sides).unionByName(
        drift.value_counts(weights.join(merchants, "merchant_id", "left"), _numeric(merchants), *sides))
    return drift.stability_index(write_and_reload(counts, "value_counts"))


def merchant_disjoint_split(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    ctx = RunContext(spark, source_dir, cfg)
    return mdl.merchant_disjoint_split(ctx.model_population, cfg.model)


def linked_merchant_split(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Splits of the model population's merchants in which linked merchants are on one side."""
    ctx = RunContext(spark, source_dir, cfg)
    links = linked_merchants(spark, source_dir, cfg).select("merchant_id", "group_id")
    groups = ctx.model_population.select("merchant_id").distinct().join(links, "merchant_id", "left").select(
        "merchant_id", F.coalesce("group_id", "merchant_id").alias("group_id"))
    return mdl.group_disjoint_split(write_and_reload(groups, "population_groups"), cfg.model)


def class_weights(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return mdl.class_weights(merchant_disjoint_split(spark, source_dir, cfg))


def fraud_prevalence(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    ctx = RunContext(spark, source_dir, cfg)
    splits = mdl.merchant_disjoint_split(ctx.model_population, cfg.model)
    return met.fraud_prevalence(ctx.model_population, splits)


class _Training:
    """Materialised inputs of a training run: model rows with features, splits, weights."""

    def __init__(self, spark: SparkSession, source_dir: str, cfg: Config):
        ctx = RunContext(spark, source_dir, cfg).materialise()
        self.cfg, self.ctx = cfg, ctx
        self.full = write_and_reload(build_classed_features(ctx), "model_features")
        self.rows = _in_model_population(self.full)
        self.feature_cols = ft.feature_columns(self.full)
        self.splits = write_and_reload(
            mdl.merchant_disjoint_split(self.rows.select("txn_id", "merchant_id", "class"), cfg.model),
            "model_splits",
        )
        self.weights = mdl.class_weights(self.splits)

    def fit(self, split: int, at_once: int = 1) -> PipelineModel:
        train = mdl.weighted_training_rows(self.rows, self.splits, self.weights, split)
        return mdl.fit(train, self.feature_cols, self.cfg.model, at_once=at_once)

    def side(self, split: int, side: str | None) -> DataFrame:
        s = self.splits.where(F.col("split") == split)
        if side is not None:
            s = s.where(F.col("side") == side)
        return self.rows.join(s.select("txn_id", "side"), "txn_id", "inner")


def model_path(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT, name: str = MODEL_NAME) -> str:
    """Folder of the classifier fitted on this dataset under this configuration."""
    return dataset_path(spark, f"models/{name}/{cfg.digest}", source_dir)


def _fit_and_save(run: _Training) -> PipelineModel:
    model = run.fit(run.cfg.model.holdout_split)
    model.write().overwrite().save(model_path(run.ctx.spark, run.ctx.source_dir, run.cfg))
    return model


def _is_saved(spark: SparkSession, source_dir: str, cfg: Config) -> bool:
    return path_exists(spark, f"{model_path(spark, source_dir, cfg)}/metadata")


def saved_model(spark: SparkSession, source_dir: str, cfg: Config, run: _Training | None = None) -> PipelineModel:
    """The saved classifier of this dataset, fitted and saved first if there is none yet.

    It is then fitted on the inputs in ``run``, where a job has them at hand.
    """
    if not _is_saved(spark, source_dir, cfg):
        _fit_and_save(run or _Training(spark, source_dir, cfg))
    return PipelineModel.load(model_path(spark, source_dir, cfg))


def train_fraud_classifier(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Fit on the hold-out split's training side, save the model, score its test side."""
    run = _Training(spark, source_dir, cfg)
    scored = mdl.score(_fit_and_save(run), run.side(cfg.model.holdout_split, "test"), cfg.model.threshold)
    return scored.select("txn_id", "merchant_id", F.col("class").cast("int"), "probability", "flag")


def tune_classifier(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT,
                    alternatives: Sequence[dict] = ALTERNATIVES) -> DataFrame:
    """Try the configured setting and ``alternatives`` on validation merchants; save the best as a model of its own.

    A quarter of the training merchants is set aside for validation. Each fit stops when these
    payments no longer gain from another tree. The best setting is then fitted on all training
    merchants, with the rounds it needed, and only then meets the test merchants.
    """
    run, split = _Training(spark, source_dir, cfg), cfg.model.holdout_split
    train = mdl.weighted_training_rows(run.rows, run.splits, run.weights, split)
    merchants = train.select("merchant_id").distinct()
    aside = mdl.hold_out(merchants, math.ceil(cfg.model.test_fraction * merchants.count()), "validation", cfg.model)
    train = write_and_reload(train.join(aside, "merchant_id"), "tuning_rows")

    def auc(model: PipelineModel, rows: DataFrame) -> float | None:
        return met.roc_auc(mdl.score(model, rows, cfg.model.threshold)).first()["auc"]

    settings = [{}, *alternatives]

    def attempt(setting: dict) -> tuple[ModelParams, float | None]:
        params = replace(cfg.model, **setting)
        model = mdl.fit(train, run.feature_cols, params, validation="held_out", at_once=len(settings))
        return replace(params, rounds=model.stages[-1].getNumTrees), auc(model, train.where("held_out"))

    with ThreadPoolExecutor(max_workers=len(settings)) as pool:
        tried = list(pool.map(attempt, settings))
    best = min(tried, key=lambda t: (t[1] is None, -(t[1] or 0.0), t[0].rounds))
    model = mdl.fit(train, run.feature_cols, best[0])
    model.write().overwrite().save(model_path(spark, source_dir, cfg, TUNED_MODEL_NAME))
    test_auc = auc(model, run.side(split, "test"))
    return spark.createDataFrame(
        [(p.depth, p.learning_rate, p.subsample, p.rounds, found, (p, found) == best, test_auc if (p, found) == best else None)
         for p, found in tried],
        "depth int, learning_rate double, subsample double, rounds int, validation_auc double, chosen boolean, test_auc double")


def score_payments(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Score both sides of the hold-out split with the saved model and write the scored table."""
    run = _Training(spark, source_dir, cfg)
    model = saved_model(spark, source_dir, cfg, run)
    scored = mdl.score(model, run.side(cfg.model.holdout_split, None), cfg.model.threshold).select(
        "txn_id", "merchant_id", "ts", "amount", F.col("class").cast("int"), "side", "probability", "flag"
    )
    return write_and_reload(scored, "scored_payments")


def calibrated_scores(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Probabilities of the held-out merchants' payments, corrected to match the fraud shares seen among them."""
    return calibrate(score_payments(spark, source_dir, cfg).where("side = 'test'"), cfg.model)


def stop_at_flag_backtest(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Losses avoided and sales turned away per month, had each held-out merchant been stopped at its first flag."""
    scored = score_payments(spark, source_dir, cfg).where("side = 'test'")
    ctx = RunContext(spark, source_dir, cfg)
    sales = ctx.current.where(is_successful() & in_period(cfg.period.start, cfg.period.end)).select(
        F.col("txn_id").cast("string").alias("id"), "merchant_id", "ts", "amount")
    losses = lab.dated_debit_status(ctx.t.chargebacks, ctx.t.ledger, ctx.t.payouts, cfg).where("debit_status = 'Loss'").select(
        F.col("chargeback_id").alias("id"), "merchant_id", F.col("original_txn_ts").alias("ts"), "amount")
    first, after = cfg.period.start, cfg.period.end
    count = (after.year - first.year) * 12 + after.month - first.month
    months = [dt.date(first.year + (first.month - 1 + i) // 12, (first.month - 1 + i) % 12 + 1, 1) for i in range(count)]
    return reviews.stop_at_flag(scored, sales, losses, months)


def holdout_report(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Accuracy of the saved classifier on its training payments next to that on the held-out merchants."""
    return met.side_report(score_payments(spark, source_dir, cfg))


def cross_validate_classifier(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Refit on each split and average nine test metrics (null-valued splits left out).

    The splits are fitted concurrently on the one session, as independent Spark jobs;
    each writes its scored test side before its metrics are read.
    """
    run = _Training(spark, source_dir, cfg)

    def evaluate(split: int) -> DataFrame:
        model = run.fit(split, at_once=cfg.model.n_splits)
        scored = mdl.score(model, run.side(split, "test"), cfg.model.threshold)
        scored = write_and_reload(scored.select("txn_id", "merchant_id", "ts", "amount", "class", "probability",
                                                "flag"), f"cv_scored/split={split}")
        c = met.classification_metrics(scored).select(
            F.col("precision").alias("txn_precision"), F.col("recall").alias("txn_recall"), F.col("f1").alias("txn_f1")
        )
        m = met.merchant_metrics(scored).select(
            F.col("precision").alias("merchant_precision"), F.col("recall").alias("merchant_recall"),
            F.col("queue_rate").alias("merchant_queue_rate"),
        )
        a = met.amount_metrics(scored).select(
            F.col("precision").alias("amount_precision"), F.col("recall").alias("amount_recall"),
            F.col("queue_rate").alias("amount_queue_rate"),
        )
        return _one_row(c, m, a)

    splits = range(1, cfg.model.n_splits + 1)
    with ThreadPoolExecutor(max_workers=cfg.model.n_splits) as pool:
        rows = list(pool.map(evaluate, splits))
    per_split = rows[0]
    for row in rows[1:]:
        per_split = per_split.unionByName(row)
    metrics = per_split.columns
    stacked = per_split.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).alias("value")) for n in metrics])).alias("m")
    ).select("m.*")
    return stacked.groupBy("metric").agg(F.avg("value").alias("value"))


def _one_row(*frames: DataFrame) -> DataFrame:
    """Place the columns of several one-row frames side by side."""
    spark = frames[0].sparkSession
    values: dict[str, float | None] = {}
    for f in frames:
        values.update(f.first().asDict())
    schema = T.StructType([T.StructField(k, T.DoubleType(), True) for k in values])
    return spark.createDataFrame([tuple(values.values())], schema)


def top_feature_importances(spark: SparkSession, source_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """The hundred most important features of the saved model, ranked."""
    model = saved_model(spark, source_dir, cfg)
    cols = model.stages[0].getInputCols()
    rows = mdl.feature_importances(model, cols, 100)
    schema = T.StructType([
        T.StructField("rank", T.IntegerType(), False),
        T.StructField("feature", T.StringType(), False),
        T.StructField("importance", T.DoubleType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def _to_review(rows: DataFrame, ctx: RunContext, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The period's payments made through pay links or the virtual terminal."""
    eligible = ctx.source_class.where(F.col("subtype_code") != 2).select("txn_id")
    return rows.where(in_period(start, end)).join(eligible, "txn_id", "left_semi")


def _score_period(spark: SparkSession, source_dir: str, cfg: Config, start: dt.datetime, end: dt.datetime) -> tuple[DataFrame, RunContext]:
    """Scores of the period's payments to review, and the context they come from.

    Without a saved model, the features come from the inputs that are built to fit it.
    """
    if _is_saved(spark, source_dir, cfg):
        run, ctx = None, RunContext(spark, source_dir, cfg).materialise()
        features = build_full_features(ctx, write_and_reload(_to_review(ctx.detailed_spine, ctx, start, end), "payments_to_review"))
    else:
        run = _Training(spark, source_dir, cfg)
        ctx, features = run.ctx, _to_review(run.full, run.ctx, start, end)
    scored = mdl.score(saved_model(spark, source_dir, cfg, run), features, cfg.model.threshold).select(
        "txn_id", "merchant_id", "ts", "probability", "flag"
    )
    label = f"{start:%Y%m%d}_{end:%Y%m%d}"
    out = f"{dataset_path(spark, 'review_flags', source_dir)}/period={label}"
    write_table(scored, out)
    return spark.read.parquet(out), ctx


def score_new_period(
    spark: SparkSession, source_dir: str, cfg: Config = DEFAULT,
    start: dt.datetime = utc(2023, 7, 1), end: dt.datetime = utc(2023, 8, 1),
) -> DataFrame:
    """Score a period's pay-link and virtual-terminal spine payments with the saved model.

    Features use only history before each payment. Flags are written to a folder
    partitioned by period; rerunning a period replaces only that partition.
    """
    return _score_period(spark, source_dir, cfg, start, end)[0]


def merchant_review_queue(
    spark: SparkSession, source_dir: str, cfg: Config = DEFAULT,
    start: dt.datetime = utc(2023, 7, 1), end: dt.datetime = utc(2023, 8, 1),
) -> DataFrame:
    """Merchants flagged in a period in the order to review them, with the money that is at stake."""
    scored, ctx = _score_period(spark, source_dir, cfg, start, end)
    scored = scored.join(ctx.spine.select("txn_id", "amount"), "txn_id")
    return reviews.review_queue(
        scored, ctx.payouts, mer.payments_disabled_merchants(ctx.t.merchants, cfg), linked_merchants(spark, source_dir, cfg))


def flag_reasons(
    spark: SparkSession, source_dir: str, cfg: Config = DEFAULT,
    start: dt.datetime = utc(2023, 7, 1), end: dt.datetime = utc(2023, 8, 1),
) -> DataFrame:
    """The five features that raised the probability of each payment flagged in a period the most."""
    run = _Training(spark, source_dir, cfg)
    model = saved_model(spark, source_dir, cfg, run)
    features = model.stages[0].getInputCols()
    trained = run.side(cfg.model.holdout_split, "train").withColumns({"_rows": F.lit(1), "_none": F.lit(0)})
    counts = write_and_reload(drift.value_counts(trained, features, "_rows", "_none"), "value_counts")
    typical = drift.quantile_edges(counts, bins=2).select("feature", F.get("edges", F.lit(0)).alias("value"))
    scored = mdl.score(model, _to_review(run.full, run.ctx, start, end), cfg.model.threshold)
    return reviews.flag_reasons(write_and_reload(scored.where("flag"), "flagged_payments"), typical, model)
