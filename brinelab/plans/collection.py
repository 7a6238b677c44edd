"""Access to the tables in a data directory and the derived views shared by many queries."""

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from brinelab.functions.text import base_name
from brinelab.operators import abundance, cleaning, images, matrix, unified, validation
from brinelab.operators.joins import filter_files_by_name
from brinelab.scratch import checkpoint
from brinelab.sources.tables import read_table

# Split date for historical data: models train on earlier data, and replayed jobs end their first batch here.
CUTOFF = date(2024, 1, 1)


@dataclass(frozen=True)
class Collection:
    """Lazy views over a data directory."""

    spark: SparkSession
    data_dir: str

    def __getitem__(self, table: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table)

    def cleaned_samples(self) -> DataFrame:
        """Return all raw sample rows with typed columns."""
        return cleaning.clean_samples(self["samples_raw"])

    def valid_samples(self) -> DataFrame:
        """Return the cleaned rows that pass every severe rule, including duplicates."""
        return validation.filter_valid(self.cleaned_samples())

    def first_samples(self) -> DataFrame:
        """Return the first valid row for each sample ID."""
        return validation.first_samples(self.valid_samples())

    def panel(self) -> DataFrame:
        """Return the count matrix's data rows in wide format, with cells parsed as counts."""
        return matrix.to_wide_counts(self["asv_matrix"])

    def panel_abundances(self) -> DataFrame:
        """Return the count matrix's positive counts, summed per sample and feature."""
        return abundance.abundances(matrix.to_long_counts(self["asv_matrix"]))

    def samples_with_counts(self) -> DataFrame:
        """Return the unified rows without the image columns, which avoids decoding the images."""
        return unified.with_counts(self.valid_samples(), self.panel())

    def readable_images(self) -> DataFrame:
        """Return the file names of the images that can be converted to thumbnails."""
        return images.readable(self["image_files"])

    def readable_images_of(self, samples: DataFrame) -> DataFrame:
        """Return the file names of the readable images referenced by ``samples``. No other images are decoded."""
        batches = filter_files_by_name(
            self["image_files"],
            samples.select(base_name("image_ref").alias("file_name")),
        )
        return reduce(
            DataFrame.union, [checkpoint(images.readable(batch)) for batch in batches]
        )

    def unified_rows(self) -> DataFrame:
        """Return the valid samples joined with their matrix counts and thumbnails."""
        return unified.with_thumbnails(
            self.samples_with_counts(), self.readable_images()
        )

    def abundances(self, packed: bool = False) -> DataFrame:
        """Sum the sparse counts per sample and feature. If ``packed``, return one row of arrays per sample."""
        return abundance.abundances(self["asv_counts"], packed)

    def diversity(self) -> DataFrame:
        """Compute each sequenced sample's diversity metrics from the sparse counts."""
        return abundance.diversity(self.abundances())
