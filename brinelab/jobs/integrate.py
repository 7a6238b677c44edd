"""Second ETL job: join the valid samples with the count matrix and the thumbnails."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinelab.jobs import layout
from brinelab.jobs.layout import EtlFolder
from brinelab.operators import unified
from brinelab.operators.cleaning import require_columns
from brinelab.operators.matrix import TaxonomyRow, to_wide_counts
from brinelab.sources import records

log = logging.getLogger(__name__)

REPORT_SCHEMA = "rows bigint, images_available bigint"


def run_integration(
    samples: DataFrame,
    matrix: DataFrame,
    images: DataFrame,
    folder: EtlFolder,
    taxonomy_row: TaxonomyRow = "auto",
) -> dict[str, int]:
    """Generate missing thumbnails, overwrite the unified table, and write and return the integration report."""
    require_columns(samples, ["sample_id", "image_ref"])
    require_columns(matrix, ["row_no", "sample_id"])
    samples_with_counts = unified.with_counts(
        samples, to_wide_counts(matrix, taxonomy_row)
    )

    folder.thumbnail_store.update(images)
    unified_df = unified.with_thumbnails(
        samples_with_counts, folder.thumbnail_store.thumbnails()
    )
    folder.save_unified(unified_df)

    metrics = F.count("*").alias("rows"), F.count_if("image_available").alias(
        "images_available"
    )
    report = folder.unified().agg(*metrics).first().asDict()
    records.write_report(folder.spark, folder.path(layout.INTEGRATION_REPORT), report)
    log.info(
        "The unified table has %(rows)d rows, %(images_available)d of them with a photo",
        report,
    )
    return report
