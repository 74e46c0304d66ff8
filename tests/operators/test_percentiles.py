"""Exact percentiles match NumPy, and approximate percentiles stay within their error bounds."""

from random import Random

import numpy as np
import pytest

from sparkroster.operators.percentiles import (
    approx_percentiles,
    exact_percentiles,
    with_approx_percent_rank,
)
from sparkroster.sources.storage import create_small_df
from tests.support.compare import assert_rows_equal, collect_rows

PERCENTS = [0, 10, 50, 99, 100]


@pytest.fixture(scope="module")
def groups() -> dict[str | None, np.ndarray]:
    """Return sorted values for groups of varying sizes, some consisting mostly of ties."""
    rng = Random(0)
    sizes = [1, 2, 3, 7, 50, 126, 127, 128, 300, 5000]
    samples = {str(size): rng.sample(range(-2000, 200_000), size) for size in sizes}
    samples["tied"] = [60_000] * 2000 + rng.choices(range(59_990, 60_010), k=1000)
    samples[None] = [0, 0, 0, 5]
    return {name: np.sort(values).astype(float) for name, values in samples.items()}


@pytest.fixture(scope="module")
def rows(shuffling_spark, groups):
    data = [(name, value) for name, values in groups.items() for value in values]
    return create_small_df(
        shuffling_spark, data, "team string, value float"
    ).repartition(4)


def test_exact_percentiles(rows, groups):
    expected = [
        (name, len(values), *np.percentile(values, PERCENTS).tolist())
        for name, values in groups.items()
    ]
    assert_rows_equal(exact_percentiles(rows, ["team"], "value", PERCENTS), expected)


def test_approx_percentiles_are_input_values_within_rank_error_bound(rows, groups):
    estimates = collect_rows(approx_percentiles(rows, ["team"], "value", PERCENTS))
    assert len(estimates) == len(groups) * len(PERCENTS)
    for name, size, percent, estimate in estimates:
        assert size == len(groups[name])
        positions = np.flatnonzero(groups[name] == estimate) + 1
        assert np.abs(positions - size * percent / 100).min() <= size / 500 + 1


def test_approx_percent_rank_is_within_tolerance_and_monotonic(rows, groups):
    ranked_df = with_approx_percent_rank(rows, ["team"], "value", "estimate")
    sorted_rows = sorted(collect_rows(ranked_df), key=lambda row: row[1:])
    for name, values in groups.items():
        estimates = np.array(
            [estimate for team, _, estimate in sorted_rows if team == name]
        )
        num_greater = len(values) - np.searchsorted(values, values, side="right")
        assert np.abs(estimates - num_greater / max(len(values) - 1, 1)).max() <= 0.01
        assert (np.diff(estimates) <= 0).all()
