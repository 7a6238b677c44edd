"""Main analysis job: compute all results shown on the statistics page for a subset of the unified table."""

import logging

from pyspark.sql import DataFrame

from brinelab.functions.text import quoted
from brinelab.operators import moments, statistics, unified
from brinelab.operators.abundance import DIVERSITY, INDEX_RESOLUTION, with_row_diversity
from brinelab.operators.explorer import SampleFilter
from brinelab.scratch import stored
from brinelab.sources.records import write_table

log = logging.getLogger(__name__)

HISTOGRAM_BINS = 20


def run_analysis(
    unified_df: DataFrame, sample_filter: SampleFilter, output_dir: str
) -> DataFrame:
    """Filter a stored unified table, write five analysis tables to a new folder, and return ``statistics``.

    The tables are per-row ``diversity``; ``species_counts``; ``histograms`` of depth and both diversity indices;
    ``correlations`` between all numeric columns; and their summary ``statistics``, with the correlation to depth as
    ``depth_r``. The source table is scanned once, reading only the required months and columns.
    """
    df = sample_filter.apply(unified.prepare_for_analysis(unified_df))
    df = with_row_diversity(df, unified.panel_columns(df))
    numeric_cols = statistics.numeric_columns(df)
    key_cols = [
        name for name in ("row_no", "matrix_row_no", "sample_id") if name in df.columns
    ]
    df = stored(
        df.select(*key_cols, "species", *map(quoted, numeric_cols)), "selection"
    )
    if df.isEmpty():
        log.warning("The filters keep no rows")

    df.select(*key_cols, "depth_m", *DIVERSITY).write.parquet(f"{output_dir}/diversity")
    statistics.species_counts(df).write.parquet(f"{output_dir}/species_counts")
    histograms = statistics.histograms(
        df, ["depth_m", *DIVERSITY[:2]], HISTOGRAM_BINS, INDEX_RESOLUTION
    )
    histograms.write.parquet(f"{output_dir}/histograms")
    correlations = write_table(
        moments.correlation_matrix(df, numeric_cols), f"{output_dir}/correlations"
    )
    depth_correlations = correlations.filter("col_b = 'depth_m'").selectExpr(
        "col_a AS column_name", "r AS depth_r"
    )
    summary = statistics.describe(df, numeric_cols).join(
        depth_correlations, "column_name", "left"
    )
    return write_table(summary, f"{output_dir}/statistics")
