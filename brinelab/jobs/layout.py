"""Directory layout of the ETL job outputs."""

import json

from pyspark.sql import DataFrame, SparkSession

from brinelab.functions.times import month_label
from brinelab.jobs.thumbnails import ThumbnailStore
from brinelab.operators.cleaning import COLLECTION_TIME_COLUMN, restore_types
from brinelab.operators.taxonomy import TAXON_MAP_SCHEMA
from brinelab.operators.unified import STORED_MONTH, THUMBNAIL_FOLDER
from brinelab.sources import filesystem, records

CLEANED = "cleaned_samples"
QUARANTINED = "invalid_samples"
PROVENANCE = "provenance.json"
TAXON_MAP = "taxon_map"
TAXON_MAP_ORIGIN = f"{TAXON_MAP}/_origin.json"
SAMPLES_TABLE = "samples_table"
TABLE_NAMES = "tables.json"
UNIFIED = "unified.parquet"
INTEGRATION_REPORT = "integration_report.json"
ACCEPTANCE_REPORT = "acceptance_report.json"


class EtlFolder:
    """An ETL output folder, with a reader for each of its tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.thumbnail_store = ThumbnailStore(spark, self.path(THUMBNAIL_FOLDER))

    def path(self, output_name: str) -> str:
        """Return the path of one of the outputs defined in this module."""
        return f"{self.root}/{output_name}"

    def has(self, output_name: str) -> bool:
        """Return whether the output exists."""
        return filesystem.exists(self.spark, self.path(output_name))

    def samples(self, output_name: str = CLEANED) -> DataFrame:
        """Read the cleaned or quarantined samples and restore their column types."""
        if not self.has(output_name):
            raise FileNotFoundError(
                f"There are no samples at {self.path(output_name)}; run the ingest job first"
            )
        return restore_types(records.read_csv(self.spark, self.path(output_name)))

    def report(self, output_name: str) -> dict:
        """Read a small JSON output, or return an empty dict if it does not exist."""
        return (
            json.loads(filesystem.read_text(self.spark, self.path(output_name)))
            if self.has(output_name)
            else {}
        )

    def unified(self) -> DataFrame:
        """Read the unified table without its partition column."""
        return self.unified_by_month().drop(STORED_MONTH)

    def unified_by_month(self) -> DataFrame:
        """Read the unified table with its month partition column, so date filters can prune partitions."""
        return self.spark.read.parquet(self.path(UNIFIED))

    def save_unified(self, df: DataFrame) -> None:
        """Overwrite the unified table. Skewed months are rebalanced across multiple tasks and files."""
        path = self.path(UNIFIED)
        if COLLECTION_TIME_COLUMN not in df.columns:
            df.write.parquet(path, mode="overwrite")
            return
        monthly_df = df.withColumn(
            STORED_MONTH, month_label(COLLECTION_TIME_COLUMN)
        ).hint("rebalance", STORED_MONTH)
        monthly_df.write.option("partitionOverwriteMode", "static").parquet(
            path, "overwrite", partitionBy=STORED_MONTH
        )
        # An empty DataFrame produces no partitions, so write an empty file to preserve the schema.
        if not filesystem.glob_exists(self.spark, f"{path}/{STORED_MONTH}=*"):
            df.limit(0).write.parquet(path, mode="append")

    def taxon_map(self) -> DataFrame:
        """Read the saved taxonomy lookup result for each species name."""
        return records.read_json(self.spark, self.path(TAXON_MAP), TAXON_MAP_SCHEMA)

    def run_stamp(self) -> dict:
        """Return the metadata that links an optional output to the latest ingest run."""
        return {"run_id": self.report(PROVENANCE).get("run_id")}

    def has_current_taxon_map(self) -> bool:
        """Return whether the latest ingest run wrote a taxon map. A map from an earlier run is stale."""
        return self.report(TAXON_MAP_ORIGIN) == self.run_stamp()
