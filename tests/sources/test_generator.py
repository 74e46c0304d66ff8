"""Synthetic records are uniformly distributed over their ranges and reproducible."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkroster.operators.records import flatten_address, flatten_metadata
from sparkroster.plans.quality.validation import count_violations, value_rules
from sparkroster.sources.generator import generate_employees
from sparkroster.sources.schemas import EMPLOYEES_SCHEMA
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.rows import at

SIZE = 30_000


@pytest.fixture(scope="module")
def generated(spark):
    return generate_employees(spark, SIZE, seed=3, as_of=at())


@pytest.fixture(scope="module")
def flat(generated):
    flattened_df = flatten_address(flatten_metadata(generated))
    return (
        flattened_df.withColumn("skills", F.array_join("skills", ","))
        .toArrow()
        .to_pandas()
    )


def test_records_have_sequential_ids_and_satisfy_schema_and_value_rules(
    generated, flat
):
    assert generated.schema.simpleString() == EMPLOYEES_SCHEMA.simpleString()
    assert flat["id"].tolist() == list(range(1, SIZE + 1))
    assert flat["name"].tolist() == [f"User_{index}" for index in range(SIZE)]
    assert not any(
        violations
        for *_, violations in collect_rows(count_violations(generated, value_rules()))
    )


def test_only_bonus_contains_nulls(flat):
    null_rates = flat.isna().mean()
    assert null_rates.pop("bonus") == pytest.approx(0.3, abs=0.01)
    assert not null_rates.any()


@pytest.mark.parametrize(
    ("column", "least", "greatest", "different"),
    [
        ("age", 18, 80, 63),
        ("is_active", False, True, 2),
        ("join_date", date(2020, 1, 1), date(2020, 1, 1) + timedelta(1825), 1826),
        ("last_login", at(days=-365), at(), 366),
        ("rating", 1, 5, 401),
        ("skills", "Java,Scala,Hadoop", "R,Statistics,Machine Learning", 4),
        ("dept", "Engineering", "Sales", 4),
        ("level", 1, 10, 10),
        ("street", "100 Main St", "999 Main St", 900),
        ("projects_completed", 0, 50, 51),
        ("satisfaction_score", 1, 10, 91),
    ],
)
def test_values_are_uniformly_distributed_over_full_range(
    flat, column, least, greatest, different
):
    counts = flat[column].value_counts()
    assert (counts.index.min(), counts.index.max(), len(counts)) == (
        least,
        greatest,
        different,
    )
    expected = SIZE / different
    assert (counts - expected).abs().max() < 5 * expected**0.5


def test_fields_are_independent(flat):
    codes = flat.drop(columns="name").apply(
        lambda column: column.factorize(sort=True)[0]
    )
    assert np.abs(codes.corr() - np.eye(codes.shape[1])).max(axis=None) < 0.03


def test_records_depend_on_seed_but_not_on_row_count(spark, generated):
    head_df = generated.where(F.col("id") <= 50)
    assert_rows_equal(generate_employees(spark, 50, seed=3, as_of=at()), head_df)
    assert collect_rows(
        generate_employees(spark, 50, seed=4, as_of=at())
    ) != collect_rows(head_df)


def test_accepts_zero_size_and_rejects_negative_size(spark):
    assert_rows_equal(generate_employees(spark, 0), [])
    with pytest.raises(ValueError):
        generate_employees(spark, -1)
