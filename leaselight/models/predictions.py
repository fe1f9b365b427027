"""Next-quarter predictions, returned alongside the actual outcomes.

Both models are linear, so each pass over the examples reduces to one small matrix per task, and
training takes only a few passes regardless of the number of leases.
"""

from datetime import date
from math import ceil

from pyspark.ml import Estimator, Model
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from leaselight.book import LeaseBook
from leaselight.defaults import MODEL_CUTOFF
from leaselight.functions.columns import clamp
from leaselight.functions.dates import start_of_day
from leaselight.models import features
from leaselight.policy import STANDARD_POLICY, BillingPolicy
from leaselight.sinks.model_store import ModelStore
from leaselight.sinks.workspace import resolve_output_folder
from leaselight.sources import Source

# A small ridge penalty, which keeps collinear features from getting large offsetting coefficients.
_REG_PARAM = 0.005

# Approximate number of examples per task during training.
_EXAMPLES_PER_TASK = 100_000


def _fit(
    estimator: Estimator, examples: DataFrame, outcome: str, cutoff: date
) -> Model | None:
    """Fit a model on the quarters before the cutoff. Return ``None`` if the label never varies."""
    train_df = examples.filter(col("cutoff") < cutoff).select(
        "customer_id", "cutoff", "features", col(outcome).cast("double").alias("label")
    )
    min_label, max_label, count = train_df.agg(
        F.min("label"), F.max("label"), F.count("*")
    ).first()
    if min_label == max_label:
        return None
    # The solver amplifies rounding error, so summation order must not depend on ledger partitioning.
    repartitioned_df = train_df.repartition(
        ceil(count / _EXAMPLES_PER_TASK), "customer_id"
    )
    return estimator.fit(repartitioned_df.sortWithinPartitions("customer_id", "cutoff"))


def _predict(
    model: Model | None, examples: DataFrame, cutoff: date, default: float
) -> DataFrame:
    """Add a ``prediction`` to the examples at the cutoff, using ``default`` if there is no model."""
    scoring_df = examples.filter(col("cutoff") == cutoff)
    if model is None:
        return scoring_df.withColumn("prediction", lit(float(default)))
    return model.transform(scoring_df).withColumn(
        "prediction", F.round("prediction", 6)
    )


def exclusion_risk_scores(
    spark: SparkSession,
    source: Source,
    cutoff: date = MODEL_CUTOFF,
    retrain: bool = False,
    policy: BillingPolicy = STANDARD_POLICY,
    output_dir: str | None = None,
    training_quarters: int | None = None,
) -> DataFrame:
    """Predict the three-month exclusion probability of each lease in good standing at the cutoff.

    The model is saved under ``exclusion_risk_model``. Later runs reuse the latest model trained on
    or before their own cutoff, unless ``retrain`` is set. Training uses the last
    ``training_quarters`` that ended by the cutoff (all by default). Without training data, every
    lease scores 0.5.
    """
    book = LeaseBook.read(spark, source, start_of_day(cutoff), policy)
    store = ModelStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/exclusion_risk_model"
    )
    model_path = None if retrain else store.newest(trained_by=cutoff)
    quarters = 0 if model_path else training_quarters
    examples = features.build_examples(book, cutoff, quarters).filter(
        "in_good_standing"
    )
    if model_path:
        model = GeneralizedLinearRegressionModel.load(model_path)
    else:
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=_REG_PARAM, tol=1e-2
        )
        model = _fit(estimator, examples, "went_bad", cutoff)
        if model is not None:
            store.save(model, cutoff)
    scored = _predict(model, examples, cutoff, default=0.5)
    return scored.selectExpr("customer_id", "went_bad", "prediction AS risk_score")


def collections_forecast(
    spark: SparkSession,
    source: Source,
    cutoff: date = MODEL_CUTOFF,
    policy: BillingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Forecast how many instalments (0 to 6) each lease will pay in the quarter from the cutoff.

    Training uses all quarters that ended by the cutoff. Without training data, every lease is
    assumed to pay on schedule.
    """
    book = LeaseBook.read(spark, source, start_of_day(cutoff), policy)
    examples = features.build_examples(book, cutoff).filter("emi_cents > 0")
    estimator = GeneralizedLinearRegression(family="gaussian", regParam=_REG_PARAM)
    model = _fit(estimator, examples, "actual_instalments", cutoff)
    forecast = clamp(col("prediction"), 0, features.MAX_INSTALMENTS)
    return _predict(model, examples, cutoff, default=features.HORIZON_MONTHS).select(
        "customer_id", "actual_instalments", forecast.alias("forecast_instalments")
    )
