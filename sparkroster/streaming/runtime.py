"""Start and await streaming queries with exactly-once output."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sparkroster.sources.outputs import OutputFolder
from sparkroster.sources.storage import join_path, scratch_tables
from sparkroster.sources.versioned import VersionedTable
from sparkroster.streaming.repeats import SeenIds

POLL_SECONDS = 1


@dataclass(frozen=True)
class StreamOutput:
    """Output location and trigger settings for streaming queries.

    With an `interval` such as '1 minute', queries run until stopped. Without one, they process
    all available data and then stop.
    """

    folder: OutputFolder
    interval: str | None = None

    @classmethod
    def at(
        cls, spark: SparkSession, path: str | None, interval: str | None = None
    ) -> "StreamOutput":
        """Create an instance for `path`, defaulting to a new directory in shared storage."""
        return cls(OutputFolder.at(spark, path), interval)

    def append(self, name: str, df: DataFrame) -> StreamingQuery:
        """Append `df` to the named dataset. The file sink's commit log makes replays idempotent."""
        writer = df.writeStream.format("parquet").option(
            "path", self.folder.path_of(name)
        )
        return self._start(writer, join_path(self.folder.path, "checkpoints", name))

    def merge(self, table: VersionedTable, df: DataFrame) -> StreamingQuery:
        """Merge each micro-batch into `table`.

        The batch id is used as the table version, so a replayed batch overwrites only its own
        previous attempt.
        """
        writer = df.writeStream.foreachBatch(
            lambda batch_df, batch_id: table.merge(batch_id, batch_df)
        )
        return self._start(writer, join_path(table.path, "checkpoint"))

    def merge_unseen(
        self,
        table: VersionedTable,
        df: DataFrame,
        seen_ids: SeenIds,
        transform: Callable[[DataFrame], DataFrame],
    ) -> StreamingQuery:
        """Like `merge`, but first deduplicate against `seen_ids` and apply `transform`."""

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_tables():
                table.merge(batch_id, transform(seen_ids.take_in(batch_id, batch_df)))

        writer = df.writeStream.foreachBatch(merge_batch)
        return self._start(writer, join_path(table.path, "checkpoint"))

    def replace(
        self, table: VersionedTable, aggregated_df: DataFrame
    ) -> StreamingQuery:
        """Write the complete aggregation result as a new version of `table` after each batch."""
        writer = aggregated_df.writeStream.outputMode("complete").foreachBatch(
            lambda batch_df, batch_id: table.replace(batch_id, batch_df)
        )
        return self._start(writer, join_path(table.path, "checkpoint"))

    def _start(self, writer: DataStreamWriter, checkpoint_dir: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
