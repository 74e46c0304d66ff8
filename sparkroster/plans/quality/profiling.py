"""Data profiling for raw employee records."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NumericType,
    StructType,
    TimestampType,
)

from sparkroster.functions.numbers import sum_or_zero
from sparkroster.sources.storage import create_small_df
from sparkroster.sources.tables import read_table


def scalar_fields(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, DataType]]:
    """Recursively yield each scalar field's dotted path and type, skipping arrays and maps."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from scalar_fields(field.dataType, f"{prefix}{field.name}.")
        elif not isinstance(field.dataType, ArrayType | MapType):
            yield prefix + field.name, field.dataType


def profile_fields(records: DataFrame) -> DataFrame:
    """Compute null, NaN and exact distinct counts and the numeric range for each scalar field.

    Records are unpivoted to narrow (field, value) rows and counted per value, so all fields share
    one scan and one shuffle.
    """
    fields = list(scalar_fields(records.schema))
    encoded = [
        _encode_value(i, F.col(path), dtype) for i, (path, dtype) in enumerate(fields)
    ]
    value_counts = (
        records.select(F.inline(F.array(*encoded)))
        .groupBy("field", "number", "exact", "text")
        .agg(F.count("*").alias("rows"))
    )
    # Add placeholder rows with null counts so every field is reported even if the input is empty.
    placeholders = create_small_df(
        records.sparkSession, [(i,) for i in range(len(fields))], "field int"
    )
    is_null = F.isnull("number") & F.isnull("exact") & F.isnull("text")
    non_nan_value = F.when(~F.isnan("number"), F.col("number"))
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(
            F.get(F.lit([path for path, _ in fields]), "field").alias("field_name")
        )
        .agg(
            sum_or_zero(F.when(is_null, F.col("rows"))).alias("null_count"),
            sum_or_zero(F.when(F.isnan("number"), F.col("rows"))).alias("nan_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.min(non_nan_value).alias("min_value"),
            F.max(non_nan_value).alias("max_value"),
        )
    )


def _encode_value(field_index: int, value: Column, dtype: DataType) -> Column:
    """Encode a scalar as a struct with a `number` for min/max, plus an `exact` integer or `text`
    for types that a double cannot represent losslessly."""
    number = value if isinstance(dtype, NumericType) else None
    exact = text = None
    if isinstance(dtype, IntegralType | BooleanType):
        exact = value
    elif isinstance(dtype, DateType):
        exact = F.unix_date(value)
    elif isinstance(dtype, TimestampType):
        exact = F.unix_micros(value)
    elif not isinstance(dtype, FloatType | DoubleType):
        text = value
    return F.struct(
        F.lit(field_index).alias("field"),
        F.lit(number).cast("double").alias("number"),
        F.lit(exact).cast("bigint").alias("exact"),
        F.lit(text).cast("string").alias("text"),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every scalar field of the raw employee records."""
    return profile_fields(read_table(spark, data_dir, "employees"))


def profile_metadata(records: DataFrame) -> DataFrame:
    """Compute entry, null and distinct counts and the most frequent value per metadata key."""
    value_counts = (
        records.select(F.explode("metadata").alias("metadata_key", "value"))
        .groupBy("metadata_key", "value")
        .agg(F.count("*").alias("entries"))
    )
    has_value = F.col("value").isNotNull()
    entry_count = F.col("entries")
    return value_counts.groupBy("metadata_key").agg(
        F.sum(entry_count).alias("entry_count"),
        sum_or_zero(F.when(~has_value, entry_count)).alias("null_value_count"),
        F.count("value").alias("distinct_values"),
        F.min_by("value", F.when(has_value, F.struct(-entry_count, "value"))).alias(
            "top_value"
        ),
        F.max(F.when(has_value, entry_count).otherwise(0)).alias("top_value_count"),
    )


def metadata_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys of the free-form metadata map."""
    return profile_metadata(read_table(spark, data_dir, "employees"))
