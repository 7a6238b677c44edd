"""Acceptance reports and audits for the outputs of an ETL run."""

import logging
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brinelab.functions.numeric import fraction_of_rows
from brinelab.functions.text import base_name
from brinelab.jobs import layout
from brinelab.jobs.layout import EtlFolder
from brinelab.operators import quality, taxonomy
from brinelab.operators.cleaning import restore_types
from brinelab.operators.joins import with_membership_flag
from brinelab.sources import filesystem, records

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "total_samples bigint, invalid_samples bigint, valid_fraction double, criterion_valid_fraction boolean, "
    "unified_exists boolean, missing_images bigint"
)


def write_acceptance_report(folder: EtlFolder) -> dict[str, object]:
    """Write and return a run's acceptance metrics. Missing outputs count as empty, and a failed check does not raise.

    Unlike the ingest quality gate, the report rounds the valid fraction to three decimal places, so 0.9496 passes.
    """
    valid_count, invalid_count = [
        folder.samples(output).count() if folder.has(output) else 0
        for output in (layout.CLEANED, layout.QUARANTINED)
    ]
    valid_fraction = float(
        round(Fraction(valid_count, max(1, valid_count + invalid_count)), 3)
    )
    unified_df = restore_types(folder.unified()) if folder.has(layout.UNIFIED) else None
    has_image_column = (
        unified_df is not None and "image_available" in unified_df.columns
    )
    report = {
        "total_samples": valid_count,
        "invalid_samples": invalid_count,
        "valid_fraction": valid_fraction,
        "criterion_valid_fraction": valid_fraction >= quality.MIN_VALID_FRACTION,
        "unified_exists": unified_df is not None,
        "missing_images": (
            unified_df.filter("NOT image_available").count()
            if has_image_column
            else None
        ),
    }
    records.write_report(folder.spark, folder.path(layout.ACCEPTANCE_REPORT), report)
    return report


def audit(folder: EtlFolder, raw_samples: DataFrame, grid: DataFrame) -> DataFrame:
    """Check a completed run's valid fraction, species match rate, image and thumbnail coverage, and grid variables.

    The species check is skipped if the run did not reconcile names.
    """

    def fraction_or_one(flag_col: str) -> Column:
        return F.coalesce(F.try_divide(F.count_if(flag_col), F.count("*")), F.lit(1.0))

    cleaned_df = folder.samples()
    unified_df = folder.unified()
    valid_fraction = F.count("*") / F.greatest(
        raw_samples.agg(F.count("*")).scalar(), F.lit(1)
    )
    thumbnail_names = folder.thumbnail_store.thumbnails().select("file_name").distinct()
    with_images_df = with_membership_flag(
        unified_df.filter("image_available"),
        base_name("thumbnail_path"),
        thumbnail_names,
        "stored",
    )
    checks = [
        (cleaned_df, "valid_fraction", valid_fraction, quality.MIN_VALID_FRACTION),
        (
            unified_df,
            "image_coverage",
            fraction_of_rows("image_available"),
            quality.MIN_IMAGE_COVERAGE,
        ),
        (with_images_df, "thumbnails_present", fraction_or_one("stored"), 1),
        (grid, "grid_variables", F.count_distinct("var_name"), 1),
    ]
    if folder.has_current_taxon_map():
        matched_df = folder.taxon_map().filter("status = 'matched'").select("species")
        species_df = with_membership_flag(
            cleaned_df.select("species").dropna().distinct(),
            F.col("species"),
            matched_df,
            "matched",
        )
        checks.append(
            (
                species_df,
                "species_match",
                fraction_or_one("matched"),
                quality.MIN_NAME_MATCH_RATE,
            )
        )

    results = [
        quality.run_checks(df, {name: (metric, threshold)})
        for df, name, metric, threshold in checks
    ]
    return reduce(lambda acc, df: acc.union(df), results)


def audit_saved_names(samples: DataFrame, path: str) -> DataFrame | None:
    """Check the samples' species against a taxon map saved as one JSON object. Return None if the file is missing."""
    spark = samples.sparkSession
    if not filesystem.exists(spark, path):
        log.warning("There is no taxon map at %s, so the names are not checked", path)
        return None
    return taxonomy.taxon_map_coverage(
        samples, records.read_json_object(spark, path), quality.MIN_NAME_MATCH_RATE
    )
