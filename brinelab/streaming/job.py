"""Shared logic for starting and resuming streaming jobs and reading their results."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from brinelab.sources.commits import CommitTable, latest_by_key


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch writer and result reader.

    ``folder`` holds the job's checkpoint and tables, and must be on shared storage. Commits are keyed by
    batch ID, so replaying a micro-batch after a restart is idempotent.
    """

    stream: DataFrame
    folder: str
    tables: Sequence[CommitTable]
    write_batch: Callable[[DataFrame, int], None]
    read_result: Callable[[], DataFrame]

    def start(self, **trigger: bool | str) -> StreamingQuery:
        """Start or resume the job with a trigger such as ``processingTime="1 minute"``."""
        writer = self.stream.writeStream.outputMode("update").foreachBatch(
            self.write_batch
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/progress"
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.read_result()

    def compact(self) -> list[str]:
        """Compact the job's tables and return the obsolete directories. The job must be stopped."""
        return [folder for table in self.tables for folder in table.compact()]


def build_upsert_job(aggregated: DataFrame, folder: str, *keys: str) -> StreamJob:
    """Build a job that upserts the changed rows of a streaming aggregation into the ``current`` table."""
    table = CommitTable(
        aggregated.sparkSession, f"{folder}/current", latest_by_key(*keys)
    )
    return StreamJob(aggregated, folder, [table], table.commit, table.read)
