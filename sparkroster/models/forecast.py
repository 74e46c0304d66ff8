"""Forecast a year of monthly hires per location from all prior years.

Most locations have too few monthly hires to model individually, so the forecast is top-down: the
company's expected annual total, times its seasonal share for the month, times the location's share
of historical hiring. Medians separate seasonality from outliers: a peak that recurs every year is
forecast in full, whereas a one-off bulk import affects neither the seasonality nor the trend.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.functions.employee import join_date, location
from sparkroster.functions.numbers import sum_or_zero
from sparkroster.sources.storage import materialize, create_small_df
from sparkroster.sources.tables import read_clean_employees

MONTHS = range(1, 13)
# Annual exponential decay factors that down-weight older years, for the trend and for the location
# shares, which change more slowly.
TREND_DECAY = 0.7
SHARE_DECAY = 0.85


def forecast_hires(records: DataFrame, year: int) -> DataFrame:
    """Return monthly forecast and actual hires in `year` for each location with earlier hires."""
    monthly_hires = materialize(
        records.select(
            location(),
            F.year(join_date()).alias("year"),
            F.month(join_date()).alias("month"),
        )
        .dropna()
        .groupBy("location", "year", "month")
        .agg(F.count("*").alias("hires")),
        "hires",
    )
    # Safe to collect and broadcast: there is at most one row per year and month.
    history = (
        monthly_hires.filter(F.col("year") < year)
        .groupBy("year", "month")
        .sum("hires")
        .collect()
    )
    company_forecast, hire_weights = (
        _forecast_company(history) if history else ([0.0] * len(MONTHS), [])
    )
    weights_df = create_small_df(
        records.sparkSession, hire_weights, "year int, month int, worth double"
    )

    hires_in_year = F.when(F.col("year") == year, F.col("hires"))
    actual = F.array(
        *(
            sum_or_zero(F.when(F.col("month") == month, hires_in_year))
            for month in MONTHS
        )
    )
    return (
        monthly_hires.join(F.broadcast(weights_df), ["year", "month"], "left")
        .groupBy("location")
        .agg(
            F.sum(F.col("hires") * F.col("worth")).alias("share"),
            actual.alias("actual"),
        )
        .filter(F.isnotnull("share"))
        .select(
            "location", "share", F.posexplode("actual").alias("index", "actual_hires")
        )
        .select(
            "location",
            (F.col("index") + 1).alias("join_month"),
            "actual_hires",
            (F.col("share") * F.get(F.lit(company_forecast), "index")).alias(
                "forecast_hires"
            ),
        )
    )


def _forecast_company(
    history: list[tuple[int, int, int]],
) -> tuple[list[float], list[tuple]]:
    """Forecast next year's company-wide monthly hires from (year, month, hires) history.

    Also returns each past month's per-hire weight, used to compute location shares. A month's total
    weight reflects the typical volume for its season and year, regardless of its actual hire count.
    """
    past_years, past_months, totals = np.array(history).T
    years, year_indices = np.unique(past_years, return_inverse=True)
    hires = np.zeros((len(years), len(MONTHS)))
    hires[year_indices, past_months - 1] = totals
    seasonality = _estimate_seasonality(hires)
    levels = np.array(
        [_estimate_annual_level(monthly_hires, seasonality) for monthly_hires in hires]
    )
    lags = years[-1] - years

    month_weights = (levels * SHARE_DECAY**lags)[year_indices] * (
        seasonality[past_months - 1] + 1 / hires.sum()
    )
    hire_weights = (month_weights / month_weights.sum() / totals).tolist()
    forecast = (_forecast_next_level(levels, lags) * seasonality).tolist()
    return forecast, list(
        zip(past_years.tolist(), past_months.tolist(), hire_weights, strict=True)
    )


def _estimate_seasonality(hires: np.ndarray) -> np.ndarray:
    """Return each month's median share of annual hires, weighting years by nonzero month count."""
    shares = hires / hires.sum(axis=1, keepdims=True)
    year_weights = np.count_nonzero(hires, axis=1)
    seasonality = np.array(
        [_weighted_median(month_shares, year_weights) for month_shares in shares.T]
    )
    return seasonality / seasonality.sum() if seasonality.any() else shares.mean(axis=0)


def _estimate_annual_level(monthly_hires: np.ndarray, seasonality: np.ndarray) -> float:
    """Return the weighted median of annualized monthly hires, or the actual total if that is 0."""
    in_season = seasonality > 0
    annualized_hires = monthly_hires[in_season] / seasonality[in_season]
    return (
        _weighted_median(annualized_hires, seasonality[in_season])
        or monthly_hires.sum()
    )


def _forecast_next_level(levels: np.ndarray, lags: np.ndarray) -> float:
    """Fit a weighted log-linear trend to the annual levels and extrapolate one year ahead."""
    weights = TREND_DECAY**lags
    log_levels = np.log(levels)
    mean_lag = np.average(lags, weights=weights)
    mean_log = np.average(log_levels, weights=weights)
    sum_of_squares = weights @ (lags - mean_lag) ** 2
    growth = (
        weights @ ((mean_lag - lags) * (log_levels - mean_log)) / sum_of_squares
        if sum_of_squares
        else 0
    )
    return np.exp(mean_log + growth * (mean_lag + 1))


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    median_bounds = np.quantile(
        values, [0.499999, 0.500001], weights=weights, method="inverted_cdf"
    )
    return median_bounds.mean()


def hiring_forecast(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Forecast a year of monthly hires per location and report them alongside the actuals."""
    return forecast_hires(read_clean_employees(spark, data_dir), year)
