"""Typed access to JSON text through Spark's variant type.

`from_json` and `get_json_object` coerce numbers to strings and accept single quotes. A variant
preserves each value's JSON type, so `5`, `5.0` and `"5"` remain distinguishable.
"""

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure the session to accept duplicate object keys, as JSON does; the last value is used.

    Spark has no per-expression option for this and reads the setting each time it plans a query.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_with_checksum(text: Column | str) -> Column:
    """Parse the JSON array `[text, hash(text)]` as a variant, for use by `extract_object_fields`.

    The parser stops after the first value and ignores trailing content. The checksum detects this:
    it is the second array element only if the text contained exactly one value.
    """
    checksum = F.xxhash64(text).cast("string")
    return F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum, F.lit("]"))
    )


def extract_object_fields(
    parsed: Column | str, text: Column | str, names: Sequence[str]
) -> Column:
    """Extract named fields as a struct of variants; null unless `text` is a single JSON object."""
    checksum_matches = F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(text)
    fields = ", ".join(f"`{name}`: variant" for name in names)
    return F.when(
        checksum_matches, F.try_variant_get(parsed, "$[0]", f"struct<{fields}>")
    )


def json_field(value: Column | str, name: str) -> Column:
    """Look up a field by exact name; null if the variant is not an object or lacks the field."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def json_string(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return _typed_value(value, "STRING")


def json_integer(value: Column) -> Column:
    """Return the variant's value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return _typed_value(value, "BIGINT")


def _typed_value(value: Column, sql_type: str) -> Column:
    return F.when(F.schema_of_variant(value) == sql_type, value.try_cast(sql_type))
