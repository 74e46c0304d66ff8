"""Record version history as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkroster.functions.employee import department
from sparkroster.operators.sequences import ordered_window
from sparkroster.plans.changes.feed import CHANGE_ORDER, is_upsert, filter_valid_changes
from sparkroster.sources.outputs import publish
from sparkroster.sources.schemas import EMPLOYEE_COLUMNS
from sparkroster.sources.tables import read_table


def build_history(changes: DataFrame) -> DataFrame:
    """Return one version per valid upsert, numbered per id and valid until that id's next change.

    Only the change keys are sorted. The wide records are shuffled once, by `change_id`, for both
    deduplication and the join to their validity periods.
    """
    valid_df = filter_valid_changes(changes)
    keys_df = valid_df.select(
        "id", *CHANGE_ORDER, is_upsert().alias("is_upsert")
    ).distinct()
    periods_df = (
        ordered_window(keys_df, ["id"], CHANGE_ORDER)
        .with_nearby(
            lambda window: {"valid_to": F.lead("changed_at").over(window)}, ahead=1
        )
        .with_running_count("version_no", F.col("is_upsert"))
        .result()
        .select("change_id", "version_no", "valid_to")
    )
    versions_df = valid_df.filter(is_upsert()).dropDuplicates(["change_id"])
    return versions_df.join(periods_df, "change_id").select(
        "change_id",
        *EMPLOYEE_COLUMNS,
        F.col("version_no").cast("int"),
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def employee_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every version of each changed record with its validity period."""
    history_df = build_history(read_table(spark, data_dir, "employee_changes"))
    published_df = publish(history_df, "employee_history", output_dir)
    validity_cols = ("valid_from", "valid_to", "is_current")
    return published_df.select(
        "change_id", "id", "version_no", "salary", department(), *validity_cols
    )
