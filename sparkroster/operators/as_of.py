"""As-of (point-in-time) join: look up the version that was in effect at the time of each event."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkroster.operators.grouping import union_all
from sparkroster.operators.sequences import ordered_window


def join_as_of(
    events_df: DataFrame, versions_df: DataFrame, key: str, time: str, tie_break: str
) -> DataFrame:
    """Add to each event the payload columns of its key's latest version at or before its `time`.

    Versions with the same timestamp are ordered by `tie_break`. The added columns are null if no
    version applies or the event's key is null.

    A range join would compare every event with every version of the same key. Instead, both
    inputs are unioned and sorted, and the latest version is forward-filled.
    """
    payload_cols = [
        column for column in versions_df.columns if column not in (key, time, tie_break)
    ]
    packed_df = versions_df.filter(F.isnotnull(key)).select(
        key,
        time,
        F.col(tie_break).alias("_tie_break"),
        F.struct(*payload_cols).alias("_version"),
    )
    is_event = F.isnull("_version")
    return (
        ordered_window(
            union_all([events_df, packed_df]), [key], [time, is_event, "_tie_break"]
        )
        .with_last_known("_in_force", F.col("_version"))
        .result()
        .filter(is_event)
        .select(*events_df.columns, "_in_force.*")
    )
