"""Queries for the sample explorer and its map."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from brinelab.operators import explorer, maps, matrix, unified
from brinelab.operators.cleaning import COLLECTION_TIME_COLUMN, MEASUREMENTS
from brinelab.operators.explorer import SampleFilter
from brinelab.plans.collection import Collection


def filter_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filter facets: available species and the depth, date and coordinate ranges."""
    return explorer.compute_facets(Collection(spark, data_dir).valid_samples())


def filter_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequenced samples of three species within a depth range, date range and bounding box."""
    sample_filter = SampleFilter(
        species=("Velquora brimata", "Zanthurix ollensis", "Quelmodon tarvus"),
        depth=(10, 200),
        collected=(date(2022, 3, 1), date(2024, 5, 31)),
        latitude=(-30, 45),
        longitude=(-120, 70.1),
        has_asv=True,
        has_coordinates=True,
    )
    filtered_df = sample_filter.apply(Collection(spark, data_dir).samples_with_counts())
    return filtered_df.select(
        "row_no",
        "matrix_row_no",
        "sample_id",
        COLLECTION_TIME_COLUMN,
        *MEASUREMENTS,
        "species"
    )


def search_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples that have an image and whose ID or species matches a case-insensitive regex."""
    data = Collection(spark, data_dir)
    matched_df = explorer.search(data.valid_samples(), "^tq2[34]-|quel.*us")
    with_images_df = SampleFilter(has_images=True).apply(
        unified.with_thumbnails(matched_df, data.readable_images_of(matched_df))
    )
    return with_images_df.select(
        "row_no", "sample_id", "species", "image_ref", "id_matches", "species_matches"
    )


def explorer_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second page of the samples collected since 2023, deepest first, with pagination totals."""
    return explorer.page(
        Collection(spark, data_dir).valid_samples(),
        SampleFilter(collected=(date(2023, 1, 1), None)),
        sort_by="depth_m",
        ascending=False,
        page_no=2,
        columns=("row_no", "sample_id", "species", "collection_date", *MEASUREMENTS),
    )


def explorer_page_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's position and page number when sorted by species and date string."""
    display_columns = ("sample_id", "species", "collection_date")
    samples = (
        Collection(spark, data_dir).valid_samples().select("row_no", *display_columns)
    )
    indexed_df = explorer.with_page_index(samples, ["species", "collection_date"])
    return indexed_df.select(
        "row_no", "row_position", "page_no", "page_row", *display_columns
    )


def sample_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the details for each sample ID: its first record, data flags and display image."""
    data = Collection(spark, data_dir)
    return explorer.build_sample_details(
        data.valid_samples(),
        matrix.drop_taxonomy_row(data["asv_matrix"]),
        data.readable_images(),
    )


def sample_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each sample ID's metadata into property-value rows."""
    return explorer.unpivot_properties(Collection(spark, data_dir).first_samples())


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 10% random sample stratified by species, with sampling weights."""
    samples = Collection(spark, data_dir).valid_samples()
    return explorer.stratified_sample(samples.select("row_no", "sample_id", "species"))


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 2,000 samples as map markers, with their labels and feature richness."""
    data = Collection(spark, data_dir)
    return maps.build_markers(data.valid_samples(), data["asv_counts"])


def geo_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of mapped samples, and their range and spread in latitude and longitude."""
    return maps.compute_extent(Collection(spark, data_dir).valid_samples())


def map_density_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample count, species count and mean depth per map tile at three zoom levels."""
    return maps.density_tiles(Collection(spark, data_dir).valid_samples())


def sampling_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sample to a contiguous sampling region, and report that region's size."""
    return maps.assign_regions(Collection(spark, data_dir).valid_samples())
