"""Persistent tables that incoming files are merged into. Each merge is a single atomic commit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brinelab.operators import matrix_files, sample_files
from brinelab.operators.abundance import abundances
from brinelab.operators.cleaning import (
    COLLECTION_TIME_COLUMN,
    MEASUREMENTS,
    require_columns,
)
from brinelab.operators.joins import filter_unseen_files
from brinelab.operators.ranking import first_per_group
from brinelab.sources.commits import CommitTable, latest_by_key, sum_by_key

_SAMPLE_COLUMNS = (
    "sample_id",
    COLLECTION_TIME_COLUMN,
    *MEASUREMENTS,
    "species",
    "image_ref",
    "asv_table_ref",
)


class CurrentSamples:
    """The latest record for each sample id, with the ``outcome`` of the last merge that affected it."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = CommitTable(spark, path, latest_by_key("sample_id"))

    def start(self, samples_df: DataFrame) -> None:
        """Initialise the table from the register's valid samples. No-op if it is already initialised."""
        if self.table.next_number() == 0:
            require_columns(samples_df, ["received_at", "row_no"])
            latest_df = first_per_group(
                samples_df, ["sample_id"], [F.desc("received_at"), F.desc("row_no")]
            )
            audit_exprs = (
                "received_at AS updated_at",
                "string(NULL) AS source_file",
                "'kept' AS outcome",
            )
            self.table.commit(latest_df.selectExpr(*_SAMPLE_COLUMNS, *audit_exprs))

    def merge(self, files_df: DataFrame) -> None:
        """Upsert the latest valid CSV record for each sample, unless it is older than the stored record."""
        valid_df = sample_files.parse_sample_records(files_df).filter("is_valid")
        latest_df = first_per_group(
            valid_df,
            ["sample_id"],
            [F.desc("delivered_at"), F.desc("file_name"), F.desc("record_no")],
        )
        stored_df = (
            self.table.changes()
            .groupBy("sample_id")
            .agg(F.max("updated_at").alias("stored_at"))
        )
        upserts_df = latest_df.join(stored_df, "sample_id", "left").filter(
            "stored_at IS NULL OR delivered_at >= stored_at"
        )
        audit_exprs = "delivered_at AS updated_at", "file_name AS source_file"
        outcome_expr = "IF(stored_at IS NULL, 'inserted', 'updated') AS outcome"
        self.table.commit(
            upserts_df.selectExpr(*_SAMPLE_COLUMNS, *audit_exprs, outcome_expr)
        )

    def read(self) -> DataFrame:
        """Return one row per sample id."""
        return self.table.read()


class StoredAbundances:
    """Read counts per sample and feature, along with the subtotal that came from merged matrices.

    Each merge atomically commits the counts together with a marker row per file, so a file is never counted
    twice, even after an interruption. A rejected file gets no marker and can be resubmitted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = CommitTable(
            spark, path, sum_by_key("sample_id", "asv_id", "applied_file")
        )

    def start(self, counts_df: DataFrame) -> None:
        """Initialise the table from long-format counts. No-op if it is already initialised."""
        if self.table.next_number() == 0:
            self.table.commit(
                abundances(counts_df).selectExpr(
                    "*", "0L AS delivered_n", "string(NULL) AS applied_file"
                )
            )

    def merge(self, files_df: DataFrame) -> None:
        """Add the counts from TSV matrices that have not been applied yet."""
        for new_files_df in filter_unseen_files(files_df, self.applied_files()):
            increments_df = abundances(
                matrix_files.parse_long_counts(new_files_df)
            ).withColumn("delivered_n", F.col("n"))
            markers_df = (
                matrix_files.validate_files(new_files_df)
                .filter("status = 'ok'")
                .selectExpr("file_name AS applied_file")
            )
            self.table.commit(
                increments_df.unionByName(markers_df, allowMissingColumns=True)
            )

    def applied_files(self) -> DataFrame:
        """Return the ``file_name`` of every matrix that has been applied."""
        return (
            self.table.changes()
            .filter("applied_file IS NOT NULL")
            .selectExpr("applied_file AS file_name")
        )

    def read(self) -> DataFrame:
        """Return one row per sample and feature."""
        return self.table.read().filter("applied_file IS NULL").drop("applied_file")
