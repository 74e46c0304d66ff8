"""Linear models over categorical features (traits), encoded as strings like 'level=4' or 'age=35'.

Treating every input as categorical makes the models robust to dirty data. A missing value is its
own category, a rare one is regularized towards zero, and an unseen one has no effect. A trained
model is a readable, auditable table of `trait` and `weight`. The table stays distributed during
fitting, so there is no limit on the number of features.
"""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkroster.functions.numbers import sum_or_zero
from sparkroster.operators.grouping import union_all
from sparkroster.operators.joins import StoredLookup
from sparkroster.sources.storage import (
    materialize_with_metrics,
    release,
    create_small_df,
    get_materialized_bytes,
)

HOLDOUT_MODULUS = 5
# Name of the intercept row in the weights table.
INTERCEPT = "baseline"
# Fitting stops once the expected relative loss reduction of the next step falls below this.
TOLERANCE = 1e-3
MAX_PASSES = 100

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Family:
    """A GLM family: its link, variance and loss functions, and the L2 penalty `ridge`.

    `loss` takes a score and the count, sum and sum of squares of the labels with that score.
    """

    score_of: Callable[[float], float]
    mean_of: Callable[[Column], Column]
    variance_at: Callable[[Column], Column]
    loss: Callable[[Column, Column, Column, Column], Column]
    ridge: float


LINEAR = Family(
    score_of=lambda mean: mean,
    mean_of=lambda score: score,
    variance_at=lambda mean: F.lit(1.0),
    loss=lambda score, n, label_sum, sum_sq: (n * score * score + sum_sq) / 2
    - label_sum * score,
    ridge=0.5,
)
LOGISTIC = Family(
    score_of=lambda mean: math.log(mean / (1 - mean)),
    mean_of=lambda score: 1 / (1 + F.exp(-score)),
    variance_at=lambda mean: mean * (1 - mean),
    loss=lambda score, n, label_sum, sum_sq: n * F.log1p(F.exp(score))
    - label_sum * score,
    ridge=2.0,
)


def is_holdout() -> Column:
    """Return whether the id is in the 20% holdout set used to evaluate models."""
    return F.col("id") % HOLDOUT_MODULUS == 0


def trait(name: str, value: Column) -> Column:
    """Encode a categorical feature as NAME=VALUE, or just NAME if the value is null."""
    return F.concat_ws("=", F.lit(name), value.cast("string"))


def binned_feature(name: str, value: Column | str, step: int) -> Column:
    """Encode a number as a categorical feature, rounded to the nearest multiple of `step`."""
    rounded = F.rint(F.try_divide(value, F.lit(float(step)))) * step
    return trait(name, rounded.try_cast("int"))


def fit_weights(
    records: DataFrame,
    features: Sequence[Column],
    label: Column,
    family: Family,
    prior: float,
) -> DataFrame:
    """Fit a weight for every observed feature value. On empty input the model predicts `prior`.

    Records with identical features are pre-aggregated. Each iteration then updates all weights
    with a diagonal Newton step, using a step size estimated from the previous iteration to account
    for interactions (Barzilai and Borwein, "Two-point step size gradient methods", 1988).
    """
    examples_df, metrics = materialize_with_metrics(
        records.groupBy(F.array(*features).alias("traits")).agg(
            F.count("*").alias("n"),
            F.sum(label).alias("total"),
            F.sum(label**2).alias("squares"),
        ),
        "examples",
        n=sum_or_zero("n"),
        total=sum_or_zero("total"),
    )
    intercept = family.score_of((metrics["total"] + prior) / (metrics["n"] + 1))
    optimizer = _Optimizer(examples_df, len(features), family, intercept)

    best, step_size = optimizer.assess(None, 0), 1.0
    for _ in range(MAX_PASSES):
        if step_size * best.promise <= 2 * TOLERANCE * abs(best.loss) + 1e-9:
            break
        trial = optimizer.assess(best, step_size)
        if trial.loss < best.loss:
            step_size *= best.promise / max(
                best.promise - trial.unspent, best.promise / 4
            )
            best, trial = trial, best
        else:
            step_size /= 3
        release(trial.table)
    else:
        logger.warning("the weights had not settled after %d passes", MAX_PASSES)
    release(examples_df)
    intercept += best.overall_error
    intercept_df = create_small_df(
        records.sparkSession, [(INTERCEPT, intercept)], "trait string, weight double"
    )
    return intercept_df.unionByName(best.table.select("trait", "weight"))


def with_score(
    records: DataFrame, features: Sequence[Column], weights: DataFrame
) -> DataFrame:
    """Add `score`: the intercept plus the record's feature weights. Unseen features add 0."""
    intercept = F.sum(F.when(F.col("trait") == INTERCEPT, F.col("weight")))
    materialized_df, metrics = materialize_with_metrics(
        weights, "weights", baseline=intercept
    )
    lookup = StoredLookup(materialized_df, get_materialized_bytes(materialized_df))
    return _sum_feature_weights(records, features, lookup, metrics["baseline"])


def _sum_feature_weights(
    records: DataFrame,
    features: Sequence[Column],
    weights: StoredLookup,
    baseline: float,
) -> DataFrame:
    renamed_df = weights.rows.select(
        F.col("trait").alias("_trait"), F.col("weight").alias("_weight")
    )
    lookup = StoredLookup(renamed_df, weights.size_in_bytes)
    scored_df = records.withColumn("score", F.lit(baseline))
    for feature in features:
        keys_df = records.select(feature.alias("_trait"))
        scored_df = lookup.join(
            scored_df.withColumn("_trait", feature), ["_trait"], "left", keys_df
        ).select(
            *records.columns,
            (F.col("score") + F.coalesce("_weight", F.lit(0.0))).alias("score")
        )
    return scored_df


@dataclass(frozen=True)
class _OptimizerState:
    """A materialized `table` of weights, their `loss`, and the next search direction `step`.

    `promise` is the rate of loss decrease along that direction, and `unspent` is the remaining
    rate along the previous one. `overall_error` is the correction to add to the intercept.
    """

    table: DataFrame
    loss: float
    step: Column
    promise: float
    unspent: float
    overall_error: float


@dataclass(frozen=True)
class _Optimizer:
    examples: DataFrame
    traits_per_record: int
    family: Family
    baseline: float

    def assess(
        self, state: _OptimizerState | None, step_size: float
    ) -> _OptimizerState:
        """Evaluate the weights after a step of `step_size` from `state`, or zero weights if None."""
        ridge = self.family.ridge
        weight = sum_or_zero("weight").cast("double")
        slope = F.col("slope")
        curvature = F.col("curvature")
        weights_df, metrics = materialize_with_metrics(
            self._evidence(state, step_size)
            .groupBy("trait")
            .agg(
                weight.alias("weight"),
                sum_or_zero("last_step").alias("last_step"),
                (F.sum("residual") - ridge * weight).alias("slope"),
                (F.sum("variance") + ridge).alias("curvature"),
                (
                    F.sum("loss") / self.traits_per_record + ridge * weight**2 / 2
                ).alias("loss"),
            ),
            "weights",
            loss=sum_or_zero("loss"),
            slope=sum_or_zero(slope),
            curvature=sum_or_zero(curvature),
            promise=sum_or_zero(slope * slope / curvature),
            unspent=sum_or_zero(slope * F.col("last_step")),
        )
        # Each of a record's features would correct the global bias in full; apply it only once.
        bias = metrics["slope"] / max(metrics["curvature"], ridge)
        overshoot = bias * (1 - 1 / self.traits_per_record)
        step = slope / curvature - overshoot
        descent_rate = metrics["promise"] - overshoot * metrics["slope"]
        return _OptimizerState(
            weights_df, metrics["loss"], step, descent_rate, metrics["unspent"], bias
        )

    def _evidence(self, state: _OptimizerState | None, step_size: float) -> DataFrame:
        """Return residual, variance and loss per example and feature, plus a row per weight."""
        scored_df = self.examples.withColumn("score", F.lit(self.baseline))
        weights_df = scored_df.limit(0).select(
            F.lit(0.0).alias("weight"), F.lit(0.0).alias("last_step")
        )
        if state:
            weight = (F.col("weight") + step_size * state.step).alias("weight")
            weights_df = state.table.select(
                "trait", weight, state.step.alias("last_step")
            )
            features = [
                F.get("traits", index) for index in range(self.traits_per_record)
            ]
            lookup = StoredLookup(weights_df, get_materialized_bytes(state.table))
            scored_df = _sum_feature_weights(
                self.examples, features, lookup, self.baseline
            )
        score, n, label_sum, sum_sq = map(F.col, ("score", "n", "total", "squares"))
        mean = self.family.mean_of(score)
        residuals_df = scored_df.select(
            "traits",
            (label_sum - n * mean).alias("residual"),
            (n * self.family.variance_at(mean)).alias("variance"),
            self.family.loss(score, n, label_sum, sum_sq).alias("loss"),
        )
        return union_all(
            [
                residuals_df.withColumn("trait", F.explode("traits")).drop("traits"),
                weights_df,
            ]
        )
