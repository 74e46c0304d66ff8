"""Detection of label spelling variants, which all other jobs treat as distinct values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.functions.employee import department, location
from sparkroster.operators.joins import join_null_safe
from sparkroster.sources.storage import materialize
from sparkroster.sources.tables import read_table


def count_spellings(records: DataFrame) -> DataFrame:
    """Count occurrences of each `spelling` of a department, location, city or skill."""
    label_cols = {
        "department": F.array(department()),
        "location": F.array(location()),
        "city": F.array("address.city"),
        "skill": F.col("skills"),
    }
    return (
        records.select(
            *(spellings.alias(name) for name, spellings in label_cols.items())
        )
        .unpivot([], list(label_cols), "field_name", "spellings")
        .select("field_name", F.explode("spellings").alias("spelling"))
        .filter(F.isnotnull("spelling"))
        .groupBy("field_name", "spelling")
        .agg(F.count("*").alias("spelling_count"))
    )


def find_spelling_variants(records: DataFrame) -> DataFrame:
    """Find variants differing from the canonical spelling only in case, padding or Unicode form.

    The most frequent spelling is canonical, with ties broken in ascending code point order.
    """
    label_keys = ["field_name", "_label"]
    spellings = materialize(count_spellings(records), "spellings").withColumn(
        "_label", F.collate(F.trim("spelling"), "UNICODE_CI")
    )
    sort_key = F.struct(-F.col("spelling_count"), "spelling")
    canonical = spellings.groupBy(*label_keys).agg(
        F.min_by("spelling", sort_key).alias("usual_spelling"),
        F.max("spelling_count").alias("usual_count"),
    )
    joined = join_null_safe(spellings, canonical, label_keys).drop("_label")
    return joined.filter(F.col("spelling") != F.col("usual_spelling"))


def label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map department, location, city and skill variants to their canonical spelling."""
    return find_spelling_variants(read_table(spark, data_dir, "employees"))
