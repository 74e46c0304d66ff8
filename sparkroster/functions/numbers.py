"""Numeric expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkroster.rules import Bands

BANDS_PER_DOUBLING = 128
_FLOAT_DOUBLINGS = 150


def is_finite(value: Column | str) -> Column:
    """Check that the value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def band_label(value: Column, bands: Bands) -> Column:
    """Label `value` with the first band whose limit exceeds it; null and NaN get the last label."""
    label = F.when(value < bands.limits[0], bands.labels[0])
    for limit, name in zip(bands.limits[1:], bands.labels[1:-1], strict=True):
        label = label.when(value < limit, name)
    return label.otherwise(bands.labels[-1])


def magnitude_band(value: Column | str) -> Column:
    """Return a log-scale band index, non-decreasing in `value`; each band is about 0.5% wide.

    This buckets any distribution into ordered ranges without scanning it first. For any input,
    32-bit floats map to fewer than 100,000 bands, each with fewer than 100,000 distinct values.
    """
    exponent = F.coalesce(F.log2(F.abs(value)), F.lit(0.0))
    clamped = F.greatest(
        F.least(exponent, F.lit(_FLOAT_DOUBLINGS)), F.lit(-_FLOAT_DOUBLINGS)
    )
    unsigned_band = F.floor((clamped + _FLOAT_DOUBLINGS) * BANDS_PER_DOUBLING) + 1
    return (F.nanvl(F.signum(value), F.lit(1.0)) * unsigned_band).cast("int")


def percent_rank_from_counts(preceding_rows: Column, total_rows: Column) -> Column:
    """Compute SQL `percent_rank` from row counts: 0 for the first row and 1 for the last."""
    return preceding_rows / F.greatest(total_rows - 1, F.lit(1))


def ntile_from_counts(
    row_number: Column, total_rows: Column, num_buckets: int
) -> Column:
    """Compute SQL `ntile` (near-equal buckets) from a 1-based row number and the row count."""
    base_size = F.floor(total_rows / num_buckets)
    num_large_buckets = total_rows % num_buckets
    in_large_bucket = row_number <= num_large_buckets * (base_size + 1)
    return (
        F.when(in_large_bucket, F.ceil(row_number / (base_size + 1)))
        .otherwise(F.ceil(F.try_divide(row_number - num_large_buckets, base_size)))
        .cast("int")
    )


def array_median(values: Column) -> Column:
    """Return an array's median, averaging the two middle values for even sizes; null if empty."""
    sorted_values = F.sort_array(values)
    middle = (F.size(values) - 1) / 2
    lower = F.get(sorted_values, F.floor(middle).cast("int"))
    upper = F.get(sorted_values, F.ceil(middle).cast("int"))
    return (lower + upper) / 2


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate with `sum`, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
