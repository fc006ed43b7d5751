"""Fatality risk: the chance that a person in a crash is killed.

A logistic regression in Spark ML over one-hot encoded person and unit
attributes.  Each person row is joined to its own unit (same CRASH_ID and
UNIT_NBR).  Outcome columns (severity, death count, time of death) never enter
the features.  Persons of held-out crashes are never trained on and are
scored by the fitted model, which is stored for later scoring.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions import labels as L
from crashlens.functions.levels import first_integer
from crashlens.sources.storage import fresh_dir

PERSON_KEY = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")

# Person attributes used as categories.
PERSON_CATEGORIES = (
    "PRSN_TYPE_ID",
    "PRSN_OCCPNT_POS_ID",
    "PRSN_GNDR_ID",
    "PRSN_EJCT_ID",
    "PRSN_REST_ID",
    "PRSN_AIRBAG_ID",
    "PRSN_HELMET_ID",
    "PRSN_ALC_RSLT_ID",
    "PRSN_DRG_RSLT_ID",
    "DRVR_LIC_TYPE_ID",
)

# Unit attributes used as categories.
UNIT_CATEGORIES = (
    "UNIT_DESC_ID",
    "VEH_BODY_STYL_ID",
    "FIRST_HARM_EVT_INV_ID",
    "CONTRIB_FACTR_1_ID",
    "VEH_DMAG_AREA_1_ID",
)

# Columns that record the outcome and must never be features.
OUTCOME_COLUMNS = ("PRSN_INJRY_SEV_ID", "DEATH_CNT", "PRSN_DEATH_TIME")

_MISSING = "(missing)"


def _band(value: Column, width: int, lo: int, hi: int) -> Column:
    """Text band of a number; out-of-range values and nulls get their own band."""
    valid = value.isNotNull() & (value >= lo) & (value <= hi)
    return F.when(valid, F.floor(value / width).cast("string")).otherwise(F.lit(_MISSING))


def feature_rows(person: DataFrame, units: DataFrame) -> DataFrame:
    """One row per distinct person with its label and text features.

    Repeated person and units rows are copies of one another, so each person
    and unit is kept once.  ``label`` is 1.0 for killed, 0.0 for any other
    recorded severity and null when severity is missing.
    """
    people = person.dropDuplicates(list(PERSON_KEY))
    vehicles = units.dropDuplicates(["CRASH_ID", "UNIT_NBR"]).select(
        "CRASH_ID",
        "UNIT_NBR",
        *UNIT_CATEGORIES,
        _band(first_integer(F.col("VEH_DMAG_SCL_1_ID")), 1, 0, 7).alias("damage_level"),
        _band(F.col("VEH_MOD_YEAR"), 5, 1900, 2030).alias("model_year_band"),
    )
    joined = people.join(vehicles, ["CRASH_ID", "UNIT_NBR"], "left")
    severity = F.col("PRSN_INJRY_SEV_ID")
    label = F.when(severity.isNull(), F.lit(None).cast("double")).otherwise(
        (severity == L.KILLED).cast("double")
    )
    texts = [F.coalesce(F.col(c), F.lit(_MISSING)).alias(c) for c in PERSON_CATEGORIES + UNIT_CATEGORIES]
    return joined.select(
        *PERSON_KEY,
        label.alias("label"),
        *texts,
        _band(F.col("PRSN_AGE"), 10, 1, 110).alias("age_band"),
        F.coalesce(F.col("damage_level"), F.lit(_MISSING)).alias("damage_level"),
        F.coalesce(F.col("model_year_band"), F.lit(_MISSING)).alias("model_year_band"),
    )


def categorical_features() -> list[str]:
    return list(PERSON_CATEGORIES + UNIT_CATEGORIES) + ["age_band", "damage_level", "model_year_band"]


def risk_pipeline(reg_param: float = 0.01, max_iter: int = 100) -> Pipeline:
    cats = categorical_features()
    indexed = [f"{c}__i" for c in cats]
    encoded = [f"{c}__v" for c in cats]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=cats, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=encoded, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter),
        ]
    )


def held_out_crash(divisor: int = 5) -> Column:
    """Persons of crashes whose id is divisible by ``divisor`` are held out."""
    return F.col("CRASH_ID") % divisor == 0


def fit_fatality_model(person: DataFrame, units: DataFrame, model_path: str | None = None) -> PipelineModel:
    """Fit on labelled persons of crashes that are not held out; store if a path is given."""
    return _fit(feature_rows(person, units), model_path)


def _fit(rows: DataFrame, model_path: str | None) -> PipelineModel:
    train = rows.filter(~held_out_crash() & F.col("label").isNotNull())
    model = risk_pipeline().fit(train)
    if model_path is not None:
        model.write().overwrite().save(model_path)
    return model


def score_persons(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``p_killed`` for each feature row, from the model's probability of class 1."""
    scored = model.transform(rows)
    return scored.select(*PERSON_KEY, vector_to_array("probability")[1].alias("p_killed"))


def fatality_risk(person: DataFrame, units: DataFrame, model_path: str) -> DataFrame:
    """Train on non-held-out persons, store the model, score every held-out person.

    Every fitting step and the scoring read the features, so these are stored
    once instead of being joined again each time.
    """
    folder = fresh_dir(person.sparkSession, "risk_features")
    feature_rows(person, units).write.parquet(folder)
    rows = person.sparkSession.read.parquet(folder)
    _fit(rows, model_path)
    return score_persons(PipelineModel.load(model_path), rows.filter(held_out_crash()))
