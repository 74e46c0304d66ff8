"""Predict the probability that an employee is inactive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.functions import employee
from sparkroster.models.traits import (
    LOGISTIC,
    fit_weights,
    is_holdout,
    binned_feature,
    trait,
    with_score,
)
from sparkroster.sources.outputs import publish
from sparkroster.sources.tables import read_clean_employees


def _features() -> list[Column]:
    """Return the model's features. The last sign-in is excluded to avoid target leakage."""
    return [
        trait("joined", F.year(employee.join_date())),
        trait("level", employee.level()),
        binned_feature("satisfaction", "satisfaction_score", 1),
        binned_feature("rating_tenths", F.col("rating").cast("double") * 10, 5),
        binned_feature("projects", "projects_completed", 10),
        binned_feature("age", "age", 5),
        binned_feature("salary", "salary", 25_000),
    ]


def train_inactivity_model(records: DataFrame) -> DataFrame:
    """Fit a logistic regression on records with non-null `is_active` and return its weights."""
    label = (~F.col("is_active")).cast("double")
    return fit_weights(
        records.filter(label.isNotNull()), _features(), label, LOGISTIC, prior=0.5
    )


def predict_inactivity(records: DataFrame, weights: DataFrame) -> DataFrame:
    """Add `risk`, the probability of being inactive, from a trained or stored model's weights."""
    risk = LOGISTIC.mean_of(F.col("score"))
    return with_score(records, _features(), weights).select(
        *records.columns, risk.alias("risk")
    )


def inactivity_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the inactivity model with 20% of ids held out, then score all employees."""
    records = read_clean_employees(spark, data_dir).withColumn(
        "is_holdout", is_holdout()
    )
    weights = train_inactivity_model(records.filter("NOT is_holdout"))
    predictions = predict_inactivity(
        records, publish(weights, "inactivity_model", output_dir)
    )
    return predictions.select("id", "is_active", "is_holdout", "risk")
