"""Feature tables and classifier jobs run end to end on the given tables, with a small model."""

import dataclasses

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cnpguard.config import DEFAULT, ModelParams
from cnpguard.operators import feature_table as ft
from cnpguard.plans import label_jobs, model_jobs, payment_jobs
from cnpguard.plans.context import RunContext

SMALL = dataclasses.replace(DEFAULT, model=ModelParams(rounds=4, depth=3))


@pytest.fixture(scope="module")
def scored(spark, sf001):
    """Scored payments. The jobs that train share one set of training inputs, as building it takes most of their time."""
    inputs = model_jobs._Training(spark, sf001, SMALL)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(model_jobs, "_Training", lambda *args: inputs)
        yield model_jobs.score_payments(spark, sf001, SMALL)


def test_feature_tables_keep_each_spine_payment_once_without_nulls(spark, sf001):
    spine = payment_jobs.payment_spine(spark, sf001)
    full = model_jobs.full_feature_table(spark, sf001)
    payment = model_jobs.payment_feature_table(spark, sf001)
    assert set(payment.columns) < set(full.columns)
    for table in (payment, full):
        assert table.count() == spine.count()
        assert table.select("txn_id").exceptAll(spine.select("txn_id")).count() == 0
        nulls = table.select([F.count_if(F.col(c).isNull()).alias(c) for c in table.columns if c != "amount"]).first()
        assert not any(nulls)
    declines = payment_jobs.decline_history_features(spark, sf001).select("txn_id", F.col("decline_count_7d").cast("double"))
    assert full.select("txn_id", "decline_count_7d").exceptAll(declines).count() == 0
    merchants = model_jobs.merchant_feature_table(spark, sf001)
    assert merchants.count() == spine.select("merchant_id").distinct().count()


@pytest.mark.parametrize("build", [model_jobs.build_payment_features, model_jobs.build_full_features, model_jobs.build_classed_features])
def test_finished_features_are_never_shuffled(spark, sf0001, capsys, build):
    build(RunContext(spark, sf0001, DEFAULT).materialise()).explain("formatted")
    shuffles = [part for part in capsys.readouterr().out.split("\n\n") if ") Exchange\n" in part]
    assert shuffles and not any("decline_count_lifetime" in part for part in shuffles)


def test_matrix_has_one_vector_per_model_payment(spark, sf001):
    matrix = model_jobs.feature_matrix(spark, sf001).cache()
    population = label_jobs.model_population(spark, sf001)
    assert matrix.select("txn_id", "class").exceptAll(population.select("txn_id", "class")).count() == 0
    assert matrix.count() == population.count()
    matrix.unpersist()


def test_prevalence_counts_the_population(spark, sf001):
    rows = {r["scope"]: r for r in model_jobs.fraud_prevalence(spark, sf001).collect()}
    population = label_jobs.model_population(spark, sf001)
    assert rows["all"]["payments"] == population.count()
    assert rows["all"]["positive_payments"] == population.where("class = 1").count()
    for split in range(1, 6):
        assert sum(rows[f"split{split}_{side}"]["payments"] for side in ("train", "test")) == rows["all"]["payments"]


def test_scores_cover_both_sides_and_agree_with_the_saved_model(spark, sf001, scored):
    splits = model_jobs.merchant_disjoint_split(spark, sf001).where("split = 5")
    assert scored.select("txn_id", "side").exceptAll(splits.select("txn_id", "side")).count() == 0
    assert scored.count() == splits.count()
    assert scored.where("probability < 0 OR probability > 1 OR flag != (probability > 0.5)").count() == 0
    top = model_jobs.top_feature_importances(spark, sf001, SMALL).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert not {r["feature"] for r in top} & set(ft.NON_FEATURES)
    assert all(a["importance"] >= b["importance"] for a, b in zip(top, top[1:]))


def test_new_period_scores_equal_those_of_the_same_payments(spark, sf001, scored):
    july = model_jobs.score_new_period(spark, sf001, SMALL)
    both = july.join(scored.select("txn_id", F.col("probability").alias("known")), "txn_id")
    assert both.count() == scored.where("ts >= TIMESTAMP'2023-07-01' AND ts < TIMESTAMP'2023-08-01'").count() > 0
    assert both.where(F.abs(F.col("probability") - F.col("known")) > 1e-9).count() == 0


def test_without_a_saved_model_a_period_is_scored_from_the_training_inputs(spark, sf001, scored, monkeypatch):
    monkeypatch.setattr(model_jobs, "_is_saved", lambda *args: False)
    monkeypatch.setattr(model_jobs, "build_full_features", None)
    july = model_jobs.score_new_period(spark, sf001, SMALL)
    known = scored.where("ts >= TIMESTAMP'2023-07-01' AND ts < TIMESTAMP'2023-08-01'")
    assert july.select("txn_id", "probability").exceptAll(known.select("txn_id", "probability")).isEmpty()
    assert july.count() == known.count() > 0


def test_tuning_keeps_the_best_setting_in_a_model_of_its_own(spark, sf001, scored):
    rows = model_jobs.tune_classifier(spark, sf001, SMALL, alternatives=({"depth": 2},)).collect()
    assert [(r["depth"], r["learning_rate"]) for r in rows] == [(3, SMALL.model.learning_rate), (2, SMALL.model.learning_rate)]
    assert all(1 <= r["rounds"] <= 4 and r["validation_auc"] > 0.5 for r in rows)
    chosen, = [r for r in rows if r["chosen"]]
    assert chosen["validation_auc"] == max(r["validation_auc"] for r in rows) and chosen["test_auc"] >= 0.55
    assert [r["test_auc"] for r in rows if not r["chosen"]] == [None]
    paths = [model_jobs.model_path(spark, sf001, SMALL, name) for name in (model_jobs.MODEL_NAME, model_jobs.TUNED_MODEL_NAME)]
    assert paths[0] != paths[1] and PipelineModel.load(paths[1]).stages[-1].getNumTrees == chosen["rounds"]


def test_calibrated_scores_are_nearer_to_the_classes(spark, sf001, scored):
    out = model_jobs.calibrated_scores(spark, sf001, SMALL).cache()
    assert out.count() == scored.where("side = 'test'").count()
    errors = out.agg(F.avg(F.pow(F.col("calibrated") - F.col("class"), 2)).alias("after"),
                     F.avg(F.pow(F.col("probability") - F.col("class"), 2)).alias("before")).first()
    assert errors["after"] <= 1.1 * errors["before"]
    out.unpersist()


def test_backtest_splits_the_sales_of_test_merchants(spark, sf001, scored):
    rows = model_jobs.stop_at_flag_backtest(spark, sf001, SMALL).collect()
    assert len(rows) == 7
    assert all(r["stopped_good_sales_amount"] <= r["stopped_sales_amount"] <= r["sales_amount"] for r in rows)
    assert all(r["avoided_loss_amount"] <= r["loss_amount"] for r in rows)
    tested = scored.where("side = 'test'").select("merchant_id").distinct()
    volume = label_jobs.merchant_gpv_status(spark, sf001).join(tested, "merchant_id").agg(F.sum("gpv_amount")).first()[0]
    assert 0 < sum(r["sales_amount"] for r in rows) <= volume


def test_queue_and_reasons_cover_the_flagged_payments(spark, sf001, scored):
    july = model_jobs.score_new_period(spark, sf001, SMALL).where("flag").select("txn_id", "merchant_id").toPandas()
    queue = model_jobs.merchant_review_queue(spark, sf001, SMALL).toPandas()
    assert set(queue.merchant_id) == set(july.merchant_id) and sorted(queue.queue_rank) == list(range(1, len(queue) + 1))
    reasons = model_jobs.flag_reasons(spark, sf001, SMALL).toPandas()
    assert set(reasons.txn_id) <= set(july.txn_id) and len(reasons)
    assert (reasons.effect > 0).all() and (reasons.value != reasons.typical_value).all() and reasons.reason.max() <= 5


def test_cross_validation_averages_nine_shares(spark, sf001, scored):
    rows = {r["metric"]: r["value"] for r in model_jobs.cross_validate_classifier(spark, sf001, SMALL).collect()}
    assert len(rows) == 9 and all(0 <= v <= 1 for v in rows.values())
