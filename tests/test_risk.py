"""The fatality risk model: held-out scoring and ranking quality."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from crashlens.plans import risk
from crashlens.plans.risk import OUTCOME_COLUMNS, categorical_features, fatality_risk, feature_rows, held_out_crash
from crashlens.sources.tables import load_crash_tables


def test_outcome_columns_are_not_features():
    assert not set(OUTCOME_COLUMNS) & set(categorical_features())


def test_held_out_scores_rank_killed_persons_first(spark, sf001, fresh):
    tables = load_crash_tables(spark, sf001)
    model_path = fresh("risk_model")
    scores = fatality_risk(tables.person, tables.units, model_path)
    keys = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]
    held_out = tables.person.filter(held_out_crash()).select(*keys).distinct()
    assert scores.count() == held_out.count() == scores.select(*keys).distinct().count()
    assert scores.filter((F.col("p_killed") < 0) | (F.col("p_killed") > 1)).isEmpty()
    labels = feature_rows(tables.person, tables.units).filter(held_out_crash()).filter("label IS NOT NULL")
    judged = scores.join(labels.select(*keys, "label"), keys)
    assert judged.filter("label = 1").count() >= 50
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_killed", labelCol="label").evaluate(judged)
    assert auc >= 0.62


def test_model_is_stored_for_later_scoring(spark, sf0001, fresh):
    from pyspark.ml import PipelineModel

    tables = load_crash_tables(spark, sf0001)
    path = fresh("stored_model")
    fatality_risk(tables.person, tables.units, path).count()
    reloaded = PipelineModel.load(path)
    rows = feature_rows(tables.person, tables.units).filter(held_out_crash())
    assert reloaded.transform(rows).count() == rows.count()


def test_features_are_joined_once(spark, sf0001, fresh, monkeypatch):
    joined = []
    monkeypatch.setattr(risk, "feature_rows", lambda *tables: joined.append(1) or feature_rows(*tables))
    tables = load_crash_tables(spark, sf0001)
    fatality_risk(tables.person, tables.units, fresh("joined_once")).count()
    assert len(joined) == 1
