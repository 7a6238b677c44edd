"""Parquet tables updated through incremental, idempotent commits."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from brinelab.operators.joins import BROADCAST_ROWS, broadcast_if_small, lookup_join
from brinelab.operators.ranking import first_per_group
from brinelab.sources import filesystem

COMMIT_NO = "commit_no"

# Number of hash buckets in a bucketed table. Existing tables depend on this value.
BUCKETS = 32

CombineFn = Callable[[DataFrame], DataFrame]


def latest_by_key(*keys: str) -> CombineFn:
    """Return a combine function for upserts that keeps the most recently committed row for each key."""
    return lambda rows: first_per_group(rows, keys, [F.desc(COMMIT_NO)])


def sum_by_key(*keys: str) -> CombineFn:
    """Return a combine function for counters that sums the non-key columns per key across all commits."""

    def combine(rows: DataFrame) -> DataFrame:
        counter_columns = [
            name for name in rows.columns if name not in (*keys, COMMIT_NO)
        ]
        return rows.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in counter_columns]
        )

    return combine


class CommitTable:
    """A merge-on-read table stored as one Parquet folder per numbered commit.

    A commit writes only its own rows, and becomes visible once Spark writes its ``_SUCCESS`` marker.
    Retrying a commit is idempotent, because readers use one folder per commit number. Storage is append-only,
    so readers and an interrupted writer cannot interfere with each other. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, combine: CombineFn = lambda rows: rows
    ):
        self.spark = spark
        self.path = path
        self.combine = combine

    def next_number(self) -> int:
        """Return the number following the last completed commit, or 0 if there is none."""
        return (
            max([*self._complete("commit"), *self._complete("snapshot")], default=-1)
            + 1
        )

    def commit(self, rows: DataFrame, commit_no: int | None = None) -> None:
        """Write ``rows`` under the given commit number, defaulting to the next one."""
        self._write(
            rows, "commit", self.next_number() if commit_no is None else commit_no
        )

    def changes(self, before: int | None = None) -> DataFrame:
        """Return the unmerged rows with their ``commit_no``, optionally limited to commits earlier than ``before``."""
        folders = self._live_folders(before)
        if not folders:
            raise FileNotFoundError(f"Nothing has been committed to {self.path}")
        return self._read(folders)

    def read(self) -> DataFrame:
        """Return the table's current rows, merged across commits."""
        return self.combine(self.changes()).drop(COMMIT_NO)

    def compact(self) -> list[str]:
        """Compact the commits into one snapshot, and return the folders that new readers no longer need.

        The last commit is excluded, because a restarted stream may replay it.
        """
        last_commit_no = self.next_number() - 1
        if last_commit_no > 0:
            self._write(
                self.combine(self.changes(before=last_commit_no)),
                "snapshot",
                last_commit_no - 1,
            )
        folders = filesystem.glob_paths(
            self.spark, f"{self.path}/{{commit,snapshot}}-*"
        )
        return sorted(set(folders) - set(self._live_folders()))

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*folders, mergeSchema=True)

    def _write(self, rows: DataFrame, kind: str, commit_no: int) -> None:
        folder = f"{self.path}/{kind}-{commit_no:010d}-{uuid.uuid4().hex}"
        writer = self._writer(
            rows.withColumn(COMMIT_NO, F.lit(commit_no).cast("bigint")), folder
        )
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder)

    def _writer(self, rows: DataFrame, folder: str) -> DataFrameWriter:
        return rows.write

    def _complete(self, kind: str, before: int | None = None) -> dict[int, str]:
        markers = filesystem.glob_paths(self.spark, f"{self.path}/{kind}-*/_SUCCESS")
        folders = {
            int(marker.rsplit("-", 2)[1]): marker.removesuffix("/_SUCCESS")
            for marker in markers
        }
        return {
            commit_no: folder
            for commit_no, folder in folders.items()
            if before is None or commit_no < before
        }

    def _live_folders(self, before: int | None = None) -> list[str]:
        snapshots = self._complete("snapshot", before)
        snapshot_no = max(snapshots, default=-1)
        newer_commits = [
            folder
            for commit_no, folder in self._complete("commit", before).items()
            if commit_no > snapshot_no
        ]
        return [snapshots[snapshot_no], *newer_commits] if snapshots else newer_commits


class BucketedCommitTable(CommitTable):
    """A commit table partitioned by the hash bucket of one key column, so that looking up a few keys is cheap."""

    def __init__(self, spark: SparkSession, path: str, key: str, combine: CombineFn):
        super().__init__(spark, path, combine)
        self.key = key

    def changes_for(
        self,
        rows: DataFrame,
        before: int | None = None,
        summarise: CombineFn = lambda changes: changes,
    ) -> DataFrame:
        """Return the changes whose key occurs in ``rows``. Files in other buckets are neither listed nor read.

        ``summarise`` may aggregate the changes, but must treat each key independently. If there are too many keys
        to broadcast, it runs before the join, so that only the aggregates are shuffled.
        """
        keys = broadcast_if_small(rows.select(self.key).distinct(), BROADCAST_ROWS)
        keys_per_bucket = dict(keys.groupBy(self._bucket()).count().collect())
        changes = self._read(
            self._live_folders(before), f"{{{','.join(map(str, keys_per_bucket))}}}"
        )
        if sum(keys_per_bucket.values()) > BROADCAST_ROWS:
            return lookup_join(summarise(changes), keys, self.key, "left_semi")
        return summarise(lookup_join(changes, keys, self.key, "left_semi"))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), BUCKETS)

    def _read(self, folders: list[str], bucket_glob: str = "*") -> DataFrame:
        schema_df = super()._read([f"{folder}/columns" for folder in folders])
        bucket_paths = [
            path
            for folder in folders
            for path in filesystem.glob_paths(
                self.spark, f"{folder}/bucket={bucket_glob}"
            )
        ]
        return (
            self.spark.read.schema(schema_df.schema).parquet(*bucket_paths)
            if bucket_paths
            else schema_df
        )

    def _writer(self, rows: DataFrame, folder: str) -> DataFrameWriter:
        """Return a writer partitioned by bucket. Save the schema separately, since an empty commit has no buckets."""
        rows.limit(0).write.parquet(f"{folder}/columns")
        bucketed_df = rows.withColumn("bucket", self._bucket()).hint(
            "rebalance", "bucket"
        )
        return bucketed_df.write.partitionBy("bucket").mode("append")
