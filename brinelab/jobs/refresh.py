"""Incrementally refresh the unified table as samples, counts and images arrive in any order."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brinelab.functions.text import base_name, quoted
from brinelab.jobs.thumbnails import ThumbnailStore
from brinelab.operators import unified, validation
from brinelab.operators.cleaning import REQUIRED_COLUMNS, clean_samples, require_columns
from brinelab.operators.joins import (
    BROADCAST_ROWS,
    FAN_OUT,
    broadcast_if_small,
    with_membership_flag,
    lookup_join,
)
from brinelab.operators.matrix import to_wide_counts
from brinelab.operators.ranking import first_per_group, deduplicate_wide_table
from brinelab.scratch import checkpoint
from brinelab.sources.commits import (
    COMMIT_NO,
    CommitTable,
    BucketedCommitTable,
    latest_by_key,
)

# row_no comes first because it sorts much faster than ids, which tend to share a prefix.
_RECORD_KEY = ["row_no", "sample_id"]
_ROW_KEY = [*_RECORD_KEY, "matrix_row_no"]
_DERIVED_COLUMNS = ["has_asv", "thumbnail_path", "image_available"]

# A digest plus its key is several times the size of an id.
_MAX_BROADCAST_DIGESTS = BROADCAST_ROWS // 2


class IncrementalUnifiedTable:
    """Unified rows from all batches so far. ``changed_in`` is the last batch that changed each row.

    A batch recomputes only the affected sample ids and commits only the rows that changed.
    That commit is the final step and all earlier steps are idempotent, so an interrupted batch can be retried.
    Sample and matrix rows are keyed by id and ``row_no``; a new row with the same key replaces the old one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.rows = BucketedCommitTable(
            spark, f"{folder}/unified_rows", "sample_id", latest_by_key(*_ROW_KEY)
        )
        self.counts = BucketedCommitTable(
            spark, f"{folder}/counts", "sample_id", latest_by_key(*_RECORD_KEY)
        )
        self.quarantine = CommitTable(
            spark, f"{folder}/quarantine", lambda df: df.drop(COMMIT_NO).distinct()
        )
        self.thumbnails = ThumbnailStore(spark, f"{folder}/{unified.THUMBNAIL_FOLDER}")

    def read(self) -> DataFrame:
        """Return the current rows, with the feature columns of all matrices ingested so far."""
        active_df = self.rows.read().filter("NOT retired")
        trailing_columns = [
            *unified.panel_columns(active_df),
            *_DERIVED_COLUMNS,
            "changed_in",
        ]
        return active_df.select(
            *map(
                quoted,
                active_df.drop(*trailing_columns, "retired").columns + trailing_columns,
            )
        )

    def apply(
        self,
        register: DataFrame | None = None,
        matrix: DataFrame | None = None,
        images: DataFrame | None = None,
    ) -> None:
        """Apply the next batch, numbered from 1. Counts and images that arrive before their sample are retained."""
        batch_no = self.rows.next_number() + 1
        incoming_df = (
            clean_samples(self._nothing(*REQUIRED_COLUMNS))
            if register is None
            else self._accepted(register)
        )
        affected_dfs = [incoming_df]
        if matrix is not None:
            require_columns(matrix, ["sample_id", "row_no"])
            self.counts.commit(to_wide_counts(matrix))
            affected_dfs.append(matrix)
        if images is not None:
            self.thumbnails.update(images)
            affected_dfs += [self._waiting_for(images)] if batch_no > 1 else []
        ids = checkpoint(
            reduce(DataFrame.union, [df.select("sample_id") for df in affected_dfs])
        )

        exceeds_broadcast_limit = ids.count() > BROADCAST_ROWS
        counts = self._counts_for(ids, exceeds_broadcast_limit)
        if batch_no == 1:
            changes_df = self._unified(incoming_df, counts).withColumn(
                "retired", F.lit(False)
            )
        else:
            versions = checkpoint(
                _flag_superseded_rows(
                    self._versions_for(ids, exceeds_broadcast_limit), counts
                )
            )
            current_df = self._live(
                versions.filter("NOT _displaced").drop("_displaced", "changed_in")
            )
            upserts_df = _get_changed_rows(
                self._unified(_get_latest_samples(versions, incoming_df), counts),
                current_df,
            )
            superseded_df = self._live(
                versions.filter("_displaced").select(*_ROW_KEY, "retired", COMMIT_NO)
            )
            tombstones_df = superseded_df.withColumn("retired", F.lit(True))
            changes_df = upserts_df.withColumn("retired", F.lit(False)).unionByName(
                tombstones_df, allowMissingColumns=True
            )
        self.rows.commit(changes_df.withColumn("changed_in", F.lit(batch_no)))

    def _accepted(self, register: DataFrame) -> DataFrame:
        validated_df = checkpoint(
            validation.validate(clean_samples(register), flag_duplicates=False)
        )
        self.quarantine.commit(validated_df.filter("NOT is_valid").drop("is_valid"))
        return validated_df.filter("is_valid").drop(
            "is_valid", "invalid_reasons", "received_at"
        )

    def _waiting_for(self, images: DataFrame) -> DataFrame:
        """Return the stored rows that are missing one of these images. Only three columns are scanned."""
        pending_df = (
            self.rows.changes()
            .filter("NOT image_available")
            .withColumn("file_name", base_name("image_ref"))
        )
        return pending_df.join(
            broadcast_if_small(images.select("file_name")), "file_name", "left_semi"
        )

    def _versions_for(self, ids: DataFrame, exceeds_broadcast_limit: bool) -> DataFrame:
        """Return all row versions for these ids. The stored subset of a large id set may still fit in a broadcast."""
        if exceeds_broadcast_limit:
            ids = lookup_join(
                self.rows.changes().select("sample_id"),
                ids.distinct(),
                "sample_id",
                "left_semi",
            )
        return self.rows.changes_for(ids)

    def _counts_for(self, ids: DataFrame, exceeds_broadcast_limit: bool) -> DataFrame:
        """Return current counts for at least these ids. Above the broadcast limit, the sample join filters them."""
        if not self.counts.next_number():
            return self._nothing("sample_id")
        if exceeds_broadcast_limit:
            return deduplicate_wide_table(
                self.counts.changes(), _RECORD_KEY, [F.desc(COMMIT_NO)]
            ).drop(COMMIT_NO)
        return checkpoint(
            self.counts.combine(self.counts.changes_for(ids)).drop(COMMIT_NO)
        )

    def _unified(self, samples: DataFrame, counts: DataFrame) -> DataFrame:
        """Join samples with thumbnails first, while the rows are still narrow, and then with counts."""
        thumbnails_df = (
            self.thumbnails.thumbnails()
            if self.thumbnails.last_run()
            else self._nothing("file_name")
        )
        return unified.with_counts(
            unified.with_thumbnails(samples, thumbnails_df), counts
        )

    def _live(self, versions: DataFrame) -> DataFrame:
        return (
            self.rows.combine(versions).filter("NOT retired").drop("retired", COMMIT_NO)
        )

    def _nothing(self, *string_columns: str) -> DataFrame:
        return self.spark.range(0).selectExpr(
            "id AS row_no", *[f"string(NULL) AS {name}" for name in string_columns]
        )


def _flag_superseded_rows(versions: DataFrame, counts: DataFrame) -> DataFrame:
    """Set ``_displaced`` on unmatched rows whose id now has counts. These are the only rows ever deleted."""
    # A matrix row with a null row_no reuses the unmatched row's key, unless its id is salted.
    needs_tombstone = F.every(F.isnotnull("row_no")) | (F.count("*") > FAN_OUT)
    matched_ids_df = (
        counts.groupBy("sample_id")
        .agg(needs_tombstone.alias("_frees"))
        .filter("_frees")
        .select("sample_id")
        .dropna()
    )
    return with_membership_flag(
        versions,
        F.when(F.isnull("matrix_row_no"), F.col("sample_id")),
        matched_ids_df,
        "_displaced",
        _ROW_KEY,
    )


def _get_latest_samples(versions: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the incoming record for each sample, falling back to its latest stored version."""
    non_sample_columns = [
        "matrix_row_no",
        *unified.panel_columns(versions),
        *_DERIVED_COLUMNS,
        "retired",
        "changed_in",
        "_displaced",
    ]
    samples = (
        versions.filter("NOT retired")
        .drop(*non_sample_columns)
        .unionByName(incoming_df, allowMissingColumns=True)
    )
    return first_per_group(samples, _RECORD_KEY, [F.desc_nulls_first(COMMIT_NO)]).drop(
        COMMIT_NO
    )


def _get_changed_rows(after: DataFrame, before: DataFrame) -> DataFrame:
    """Return new or changed rows. Values are compared only for keys that exist in ``before``."""

    def hash_row(df: DataFrame) -> Column:
        # Null fields are omitted from the JSON, so a null in a newly added column does not count as a change.
        row_struct = F.struct(*map(quoted, sorted(df.columns)))
        return F.md5(F.to_json(row_struct, {"ignoreNullFields": "true"}))

    digests_df = broadcast_if_small(
        before.select(*_ROW_KEY, hash_row(before).alias("_digest")),
        _MAX_BROADCAST_DIGESTS,
    )
    is_changed = F.isnull("_digest") | (F.col("_digest") != hash_row(after))
    return lookup_join(after, digests_df, _ROW_KEY).filter(is_changed).drop("_digest")
