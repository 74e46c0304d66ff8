"""Predict an employee's salary from their role, location and experience."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.functions import employee
from sparkroster.models.traits import (
    LINEAR,
    fit_weights,
    is_holdout,
    binned_feature,
    trait,
    with_score,
)
from sparkroster.rules import EXPECTED_RANGES
from sparkroster.sources.outputs import publish
from sparkroster.sources.tables import read_clean_employees


def _features() -> list[Column]:
    return [
        trait("department", F.trim(employee.department())),
        trait("location", F.trim(employee.location())),
        trait("level", employee.level()),
        trait("joined", F.year(employee.join_date())),
        binned_feature("age", "age", 5),
        binned_feature("projects", "projects_completed", 5),
    ]


def train_salary_model(employees_df: DataFrame) -> DataFrame:
    """Fit ridge regression weights on log in-range salaries, so effects are multiplicative."""
    log_midpoint = math.log(math.prod(EXPECTED_RANGES["salary"])) / 2
    in_range_df = employees_df.filter(employee.is_in_range("salary"))
    return fit_weights(
        in_range_df, _features(), F.log("salary"), LINEAR, prior=log_midpoint
    )


def predict_salaries(employees_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Add `predicted_salary` from the weights of a trained or stored model."""
    scored_df = with_score(employees_df, _features(), weights_df)
    return scored_df.select(
        *employees_df.columns, F.exp("score").alias("predicted_salary")
    )


def salary_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and publish the salary model, holding out 20% of the ids, and score every record."""
    employees_df = read_clean_employees(spark, data_dir).withColumn(
        "is_holdout", is_holdout()
    )
    weights_df = train_salary_model(employees_df.filter("NOT is_holdout"))
    scored_df = predict_salaries(
        employees_df, publish(weights_df, "salary_model", output_dir)
    )
    return scored_df.select("id", "salary", "is_holdout", "predicted_salary")
