"""Downturn probability classifier trained on announced cycle dates.

Dating committees announce turning points with a lag of about a year. This model gives an earlier
estimate using only the rates.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, avg, coalesce, col, exp, lag, lit, try_divide

from cyclefloor.errors import InputError
from cyclefloor.plans.estimation.announced import label_announced_phases
from cyclefloor.series import QUARTERLY_RATES
from cyclefloor.sources.inputs import Inputs, Source
from cyclefloor.sources.published import PublishedTable, publish
from cyclefloor.workspace import materialize, new_scratch_path

FIRST_SCORED_QUARTER = "2010Q1"
# Each feature is the change in the rate over the given number of rows.
FEATURE_LAGS = {"change_1": 1, "change_2": 2, "change_4": 4, "change_8": 8}
MODEL_SCHEMA = "term string, coefficient double"
INTERCEPT = "intercept"


def downturn_classifier(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    first_scored: str = FIRST_SCORED_QUARTER,
) -> DataFrame:
    """Train on labelled quarters before ``first_scored`` and score all quarters from then on.

    The model is saved to ``<out_dir>/downturn_model`` for use by `score_downturns`.
    """
    model_path = f"{out_dir or new_scratch_path(spark, 'classifier')}/downturn_model"
    labelled = label_announced_phases(Inputs(spark, source)).select(
        "country", "quarter", "urate", col("in_downturn").alias("label")
    )
    train_downturn_model(labelled.filter(col("quarter") < first_scored), model_path)
    scored = score_downturns(labelled, model_path)
    return scored.filter(col("quarter") >= first_scored).drop("urate")


def train_downturn_model(panel: DataFrame, model_path: str) -> None:
    """Fit a logistic regression to the rows of ``panel`` that have a ``label``, and save it.

    If either class is absent, falls back to an intercept-only model of the smoothed class prior.
    """
    examples = (
        _with_features(panel)
        .select(col("label").cast("double"), *FEATURE_LAGS)
        .dropna()
    )
    examples = materialize(examples, "training-rows")
    counts = dict(examples.groupBy("label").count().collect())
    if len(counts) == 2:
        assembler = VectorAssembler(inputCols=list(FEATURE_LAGS), outputCol="features")
        model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(
            assembler.transform(examples)
        )
        weights = zip(FEATURE_LAGS, model.coefficients.toArray().tolist(), strict=True)
        terms = [(INTERCEPT, model.intercept), *weights]
    else:
        terms = [
            (INTERCEPT, math.log((counts.get(1.0, 0) + 1) / (counts.get(0.0, 0) + 1)))
        ]
    publish(panel.sparkSession.createDataFrame(terms, MODEL_SCHEMA), model_path)


def score_downturns(panel: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's ``probability`` to each row, using only current and past rates."""
    model = PublishedTable(panel.sparkSession, model_path)
    if not model.exists():
        raise InputError(f"no model has been stored in {model_path}")
    terms = dict(model.read(MODEL_SCHEMA).collect())
    log_odds = terms[INTERCEPT] + sum(
        col(name) * terms.get(name, 0.0) for name in FEATURE_LAGS
    )
    probability = 1 / (1 + exp(-log_odds))
    return _with_features(panel).select(
        *panel.columns, probability.alias("probability")
    )


def _with_features(panel: DataFrame) -> DataFrame:
    """Add recent rate changes, scaled by the country's expanding mean absolute change.

    An asinh transform limits the influence of extreme values.
    """
    rate = col("urate")
    changes = {
        name: rate - lag(rate, offset).over(QUARTERLY_RATES.ordered)
        for name, offset in FEATURE_LAGS.items()
    }
    mean_abs_change = avg(F.abs("change_1")).over(QUARTERLY_RATES.so_far)

    def scale_feature(name: str) -> Column:
        return coalesce(asinh(try_divide(name, "_typical")), lit(0.0))

    return (
        panel.withColumns(changes)
        .withColumn("_typical", mean_abs_change)
        .withColumns({name: scale_feature(name) for name in FEATURE_LAGS})
    )
