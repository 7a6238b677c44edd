"""Publish tables that can be queried by name after the writing job ends, without a metastore."""

from pyspark.sql import DataFrame

from brinelab.functions.text import quoted
from brinelab.jobs import layout
from brinelab.jobs.layout import EtlFolder
from brinelab.sources import records


def publish(
    samples_df: DataFrame, folder: EtlFolder, table_name: str, in_catalog: bool = True
) -> None:
    """Overwrite the samples table and register its name in the folder and, by default, the session catalog."""
    if in_catalog:
        records.publish_table(samples_df, table_name, folder.path(layout.SAMPLES_TABLE))
    else:
        samples_df.write.parquet(folder.path(layout.SAMPLES_TABLE), mode="overwrite")
    records.write_report(
        folder.spark,
        folder.path(layout.TABLE_NAMES),
        {table_name: layout.SAMPLES_TABLE},
    )


def register_views(folder: EtlFolder) -> None:
    """Register the folder's published tables as read-only temporary views in its session."""
    if not folder.has(layout.TABLE_NAMES):
        raise FileNotFoundError(f"No table has been published in {folder.root}")
    for table_name, output_name in folder.report(layout.TABLE_NAMES).items():
        # Spark allows INSERT into a view over a plain file scan; the no-op filter makes the view read-only.
        df = folder.spark.read.parquet(folder.path(output_name)).filter("true")
        df.createOrReplaceTempView(quoted(table_name.rpartition(".")[2]))


def run_query(folder: EtlFolder, query: str) -> DataFrame:
    """Run a SQL query on the folder's published tables, in a new session with its own temporary views."""
    isolated_folder = EtlFolder(folder.spark.newSession(), folder.root)
    register_views(isolated_folder)
    return isolated_folder.spark.sql(query)
