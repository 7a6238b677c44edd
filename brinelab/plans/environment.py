"""Queries over the environmental grid, alone and joined with the samples."""

from pyspark.sql import DataFrame, SparkSession

from brinelab.operators import gap_fill, grid, grid_files, surroundings
from brinelab.plans.collection import Collection


def grid_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the grid's variables with their dimensions, shape and time range."""
    return grid.catalog(Collection(spark, data_dir)["env_grid"])


def grid_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean and standard deviation of each variable."""
    return grid.stats(Collection(spark, data_dir)["env_grid"])


def env_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean and standard deviation of each NetCDF variable over all its dimensions."""
    return grid.stats(
        grid_files.decode_field_rows(Collection(spark, data_dir)["env_files"])
    )


def approx_grid_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and tail quantiles of each variable, for use in colour scales."""
    return grid.approximate_quantiles(Collection(spark, data_dir)["env_grid"])


def grid_spatial_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variable's time series, averaged over the whole grid."""
    return grid.spatial_mean(Collection(spark, data_dir)["env_grid"])


def grid_first_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variable's spatial slice at its first time step."""
    return grid.first_slice(Collection(spark, data_dir)["env_grid"])


def grid_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each value's anomaly relative to the climatology for its grid point and time of year."""
    return grid.anomalies(Collection(spark, data_dir)["env_grid"])


def grid_coarsen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the grid to area-weighted, one-degree, quarterly fields."""
    return grid.coarsen(Collection(spark, data_dir)["env_grid"])


def grid_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill cloud gaps in the grid up to five cells from their edges, excluding land."""
    return gap_fill.fill_gaps(Collection(spark, data_dir)["env_grid"])


def sample_env_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the water temperature as of collection time and the bottom depth at each sample's position."""
    data = Collection(spark, data_dir)
    samples = surroundings.with_environment(data.valid_samples(), data["env_grid"])
    return samples.select(
        "row_no", "sample_id", "env_time", "env_temperature", "bottom_depth"
    )


def sample_position_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each sample's position and depth, flagging samples on land or below the sea floor."""
    data = Collection(spark, data_dir)
    checked = surroundings.check_positions(data.valid_samples(), data["env_grid"])
    return checked.select(
        "row_no", "sample_id", "depth_m", "deepest_bottom", "position_status"
    )


def diversity_env_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate sample diversity with each environmental variable, matched by grid cell and month."""
    data = Collection(spark, data_dir)
    return surroundings.diversity_correlations(
        data.first_samples(), data.diversity(), data["env_grid"]
    )
