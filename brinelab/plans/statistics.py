"""Distributions and summary statistics of the samples and their images."""

from pyspark.sql import DataFrame, SparkSession

from brinelab.operators import moments, otoliths, statistics, taxonomy
from brinelab.plans.collection import Collection


def species_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample count and share of the total for each species."""
    return statistics.species_counts(Collection(spark, data_dir).valid_samples())


def top_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most sampled species, with their pie chart shares."""
    return statistics.top_species(Collection(spark, data_dir).valid_samples())


def taxon_lineage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sample counts through the taxonomic hierarchy, from matched names to kingdoms."""
    data = Collection(spark, data_dir)
    return taxonomy.lineage_counts(data.valid_samples(), data["name_backbone"])


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples collected per calendar month."""
    return statistics.monthly_counts(Collection(spark, data_dir).valid_samples())


def depth_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of collection depths with 50 equal-width bins."""
    return statistics.histograms(
        Collection(spark, data_dir).valid_samples(), ["depth_m"], bins=50
    ).drop("metric")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between the coordinates, depth and panel counts of the unified rows."""
    df = Collection(spark, data_dir).samples_with_counts()
    return moments.correlation_matrix(df, statistics.numeric_columns(df))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each numeric column and the collection time."""
    return statistics.describe(
        Collection(spark, data_dir).samples_with_counts().drop("received_at")
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of sample count, mean depth and mean diversity by species, month and depth band."""
    data = Collection(spark, data_dir)
    return statistics.dashboard_cube(data.valid_samples(), data.diversity())


def otolith_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the size and shape of the otolith in each readable image."""
    return otoliths.measure_otoliths(Collection(spark, data_dir)["image_files"])
