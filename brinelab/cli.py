"""Run brinelab's jobs and queries. Every input may be a Parquet table or the raw file or folder."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from brinelab.jobs import acceptance, deliveries, exports, published
from brinelab.jobs.analysis import run_analysis
from brinelab.jobs.etl import SAMPLES_TABLE_NAME, JobFailed, run_etl, count_outputs
from brinelab.jobs.ingest import try_read_matrix, run_ingest
from brinelab.jobs.integrate import run_integration
from brinelab.jobs.layout import EtlFolder
from brinelab.jobs.merges import CurrentSamples, StoredAbundances
from brinelab.jobs.refresh import IncrementalUnifiedTable
from brinelab.jobs.thumbnails import ThumbnailStore
from brinelab.operators import abundance, explorer, quality, unified
from brinelab.operators.cleaning import MissingColumn, clean_samples, restore_types
from brinelab.operators.matrix import unpivot_positive_counts
from brinelab.operators.validation import filter_valid
from brinelab.plans import all_queries
from brinelab.session import build_session
from brinelab.sources import inputs
from brinelab.streaming.catalog import STREAM_JOBS, build_stream_job

log = logging.getLogger(__name__)

EXIT_FAILED = 1

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], int | None]

_PATH_OPTION_HELP = {
    "checklist": "table of scientific names",
    "counts": "table of long feature counts",
    "data": "folder of the tables, each as <name>.parquet",
    "files": "folder or table of delivered files",
    "folder": "output folder of an ingest or ETL run",
    "grid": "table of environmental grid rows",
    "images": "flat folder or table of photos",
    "loose-files": "absolute folder to copy the thumbnails to as PNG files",
    "matrix": "wide count matrix, as a TSV file or a table",
    "output": "folder for the results",
    "samples": "samples, as CSV or a table",
    "taxon-map": "JSON file of one object from species names to lookup results",
    "taxonomy": "table of each feature's taxon",
    "unified": "unified table, or the output folder of refresh",
}


def ingest(spark: SparkSession, args: Arguments) -> int:
    """Clean and validate samples, quarantine bad rows and record provenance."""
    register = inputs.open_samples(spark, args.samples, multiline=not args.single_line)
    images = inputs.open_images(spark, args.images) if args.images else None
    matrix = try_read_matrix(spark, args.matrix) if args.matrix else None
    folder = EtlFolder(spark, args.output)
    gate = quality.Gate(args.threshold, args.enforce)
    return run_ingest(
        register, folder, images, matrix, _read_checklist(spark, args), args.table, gate
    )


def integrate(spark: SparkSession, args: Arguments) -> None:
    """Combine cleaned samples (by default those in the output folder) with counts and thumbnails."""
    folder = EtlFolder(spark, args.output)
    samples = (
        restore_types(inputs.open_samples(spark, args.samples))
        if args.samples
        else folder.samples()
    )
    matrix = inputs.open_matrix(spark, args.matrix)
    images = inputs.open_images(spark, args.images)
    run_integration(samples, matrix, images, folder, args.taxonomy_row)


def etl(spark: SparkSession, args: Arguments) -> None:
    """Run ingest and integrate in order, and show what was written."""
    register = inputs.open_samples(spark, args.samples)
    matrix = inputs.open_matrix(spark, args.matrix)
    folder = EtlFolder(spark, args.output)
    run_etl(
        register,
        matrix,
        inputs.open_images(spark, args.images),
        folder,
        _read_checklist(spark, args),
        args.table,
    )
    count_outputs(folder, args.table).show(vertical=True)


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Apply one delivery of samples, counts or photos to the unified table kept in the output folder."""
    IncrementalUnifiedTable(spark, args.output).apply(
        inputs.open_samples(spark, args.samples) if args.samples else None,
        inputs.open_matrix(spark, args.matrix) if args.matrix else None,
        inputs.open_binary_files(spark, args.images) if args.images else None,
    )


def thumbnails(spark: SparkSession, args: Arguments) -> None:
    """Add the thumbnails that the store in the output folder lacks."""
    store = ThumbnailStore(spark, args.output)
    store.update(inputs.open_binary_files(spark, args.images))
    if args.loose_files:
        log.info("Copied out %d thumbnails", store.export(args.loose_files))


def report(spark: SparkSession, args: Arguments) -> None:
    """Save the acceptance metrics of an ETL output folder."""
    log.info(
        "Acceptance report: %s",
        acceptance.write_acceptance_report(EtlFolder(spark, args.output)),
    )


def audit(spark: SparkSession, args: Arguments) -> int:
    """Check a finished ETL run against its raw samples; exits with 2 if any check fails."""
    register = inputs.open_samples(spark, args.samples)
    grid = inputs.open_table(spark, args.grid)
    checks = acceptance.audit(EtlFolder(spark, args.output), register, grid).collect()
    for name, measured, threshold, passed in checks:
        print(
            f"{'passed' if passed else 'FAILED'}  {name}: {measured:.4g}, at least {threshold:g} wanted"
        )
    return 0 if all(check.passed for check in checks) else quality.EXIT_REJECTED


def audit_names(spark: SparkSession, args: Arguments) -> int:
    """Check that a taxon map saved as one JSON object covers the samples' species; exits with 2 if it does not."""
    names = acceptance.audit_saved_names(
        filter_valid(clean_samples(inputs.open_samples(spark, args.samples))),
        args.taxon_map,
    )
    if names is None or not (verdict := names.first()):
        return 0
    print(
        f"{'passed' if verdict.passed else 'FAILED'}  {verdict.mapped_share:.4g} of the species have an entry"
    )
    return 0 if verdict.passed else quality.EXIT_REJECTED


def sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL query on the tables that an earlier job published in its output folder."""
    _write_or_show(
        published.run_query(EtlFolder(spark, args.folder), args.statement), args.output
    )


def analyse(spark: SparkSession, args: Arguments) -> None:
    """Save the diversity, distributions, correlations and statistics of the filtered unified table."""
    run_analysis(_unified(spark, args), _build_sample_filter(args), args.output)


def summary(spark: SparkSession, args: Arguments) -> None:
    """Show the headline figures and quality checks of the filtered unified table."""
    rows = _build_sample_filter(args).apply(_unified(spark, args))
    quality.summary(rows).show(vertical=True)
    quality.build_scorecard(rows).show()


def page(spark: SparkSession, args: Arguments) -> None:
    """Show one sorted page of the filtered unified table."""
    choices = args.sort_by, not args.descending, args.page, args.page_size, args.columns
    explorer.page(_unified(spark, args), _build_sample_filter(args), *choices).orderBy(
        "row_position"
    ).show(args.page_size)


def sample(spark: SparkSession, args: Arguments) -> None:
    """Show one sample's metadata, its most abundant features and their diversity."""
    row = explorer.find_sample(_unified(spark, args), args.sample_id)
    counts = unpivot_positive_counts(row, ["sample_id"], unified.panel_columns(row))
    for table in (
        explorer.unpivot_properties(row),
        abundance.top_features(counts),
        abundance.top_feature_profile(counts),
    ):
        table.drop("sample_id").show(truncate=False)


def export(spark: SparkSession, args: Arguments) -> None:
    """Write the filtered unified table as CSV or JSON."""
    exports.export_rows(
        _build_sample_filter(args).apply(_unified(spark, args)),
        args.output,
        args.format,
    )


def export_matrices(spark: SparkSession, args: Arguments) -> None:
    """Write one TSV count matrix per sequencing run."""
    exports.export_matrices(
        inputs.open_table(spark, args.counts),
        inputs.open_table(spark, args.taxonomy),
        args.output,
    )


def load_sheets(spark: SparkSession, args: Arguments) -> None:
    """Load CSV deliveries, each by its own header."""
    deliveries.load_sample_sheets(
        inputs.open_text_files(spark, args.files), args.output
    )


def load_matrices(spark: SparkSession, args: Arguments) -> None:
    """Load TSV count matrices into one long table."""
    deliveries.load_count_matrices(
        inputs.open_matrix_files(spark, args.files), args.output
    )


def load_grids(spark: SparkSession, args: Arguments) -> None:
    """Load NetCDF files into one long table."""
    deliveries.load_grids(inputs.open_grid_files(spark, args.files), args.output)


def merge_samples(spark: SparkSession, args: Arguments) -> None:
    """Merge CSV deliveries into the current samples. The first run needs the register's table as --samples."""
    current = CurrentSamples(spark, args.output)
    if args.samples:
        current.start(
            filter_valid(clean_samples(inputs.open_samples(spark, args.samples)))
        )
    current.merge(inputs.open_text_files(spark, args.files))


def merge_counts(spark: SparkSession, args: Arguments) -> None:
    """Add new TSV matrices to the stored abundances. The first run needs --counts."""
    stored = StoredAbundances(spark, args.output)
    if args.counts:
        stored.start(inputs.open_table(spark, args.counts))
    stored.merge(inputs.open_matrix_files(spark, args.files))


def stream(spark: SparkSession, args: Arguments) -> None:
    """Bring a streaming job's tables up to date with the files that have arrived since its last run."""
    job = build_stream_job(args.name, spark, args.data, args.output)
    if args.compact:
        print(*job.compact(), sep="\n")
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up().show()


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query, and show its first rows or write it as Parquet."""
    _write_or_show(all_queries()[args.name](spark, args.data), args.output)


def build_parser() -> argparse.ArgumentParser:
    """The command line, with one subcommand for each function above."""
    parser = argparse.ArgumentParser(prog="brinelab", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Command, required: Sequence[str], optional: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name in (*required, *optional):
            command.add_argument(
                f"--{name}",
                required=name in required,
                metavar="PATH",
                help=_PATH_OPTION_HELP[name],
            )
        return command

    command = add(ingest, ["samples", "output"], ["images", "matrix", "checklist"])
    command.add_argument("--table", help="publish the valid rows as this catalog table")
    command.add_argument(
        "--threshold",
        type=float,
        default=quality.MIN_VALID_FRACTION,
        help="valid fraction wanted",
    )
    command.add_argument(
        "--enforce", action="store_true", help="exit with 2 below the threshold"
    )
    command.add_argument(
        "--single-line",
        action="store_true",
        help="cells hold no line breaks, so files can be split",
    )

    command = add(integrate, ["matrix", "images", "output"], ["samples"])
    command.add_argument(
        "--taxonomy-row",
        choices=("auto", "label", "none"),
        default="auto",
        help="how to detect it",
    )

    command = add(etl, ["samples", "matrix", "images", "output"], ["checklist"])
    command.add_argument(
        "--table", default=SAMPLES_TABLE_NAME, help="catalog table for the valid rows"
    )

    add(refresh, ["output"], ["samples", "matrix", "images"])
    add(thumbnails, ["images", "output"], ["loose-files"])
    add(report, ["output"])
    add(audit, ["samples", "grid", "output"])
    add(audit_names, ["samples", "taxon-map"])
    add(sql, ["folder"], ["output"]).add_argument(
        "statement", help="for example: SELECT count(*) FROM samples"
    )
    _add_filter_options(add(summary, ["unified"]))
    _add_filter_options(add(analyse, ["unified", "output"]))

    command = _add_filter_options(add(page, ["unified"]))
    command.add_argument("--sort-by", default="sample_id")
    command.add_argument("--descending", action="store_true")
    command.add_argument("--page", type=int, default=1)
    command.add_argument("--page-size", type=int, default=explorer.PAGE_SIZE)
    command.add_argument("--columns", nargs="+", default=())

    add(sample, ["unified"]).add_argument("sample_id")

    command = _add_filter_options(add(export, ["unified", "output"]))
    command.add_argument("--format", choices=sorted(exports.ROW_WRITERS), default="csv")

    add(export_matrices, ["counts", "taxonomy", "output"])
    for load in (load_sheets, load_matrices, load_grids):
        add(load, ["files", "output"])
    add(merge_samples, ["files", "output"], ["samples"])
    add(merge_counts, ["files", "output"], ["counts"])

    command = add(stream, ["data", "output"])
    command.add_argument("name", choices=STREAM_JOBS)
    command.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a micro-batch this often: '5 minutes'",
    )
    command.add_argument(
        "--compact",
        action="store_true",
        help="first compact the tables and list obsolete folders",
    )

    names = sorted(all_queries())
    add(query, ["data"], ["output"]).add_argument(
        "name", choices=names, metavar="name", help=", ".join(names)
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status: 0, 1 if it failed, or 2 if the data was not accepted."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("brinelab").setLevel(logging.INFO)
    try:
        return args.run(SparkSession.getActiveSession() or build_session(), args) or 0
    except (FileNotFoundError, JobFailed, MissingColumn) as error:
        log.error("%s", error)
        return EXIT_FAILED


def _add_filter_options(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
    group = command.add_argument_group("filters")
    group.add_argument("--species", nargs="+", default=())
    group.add_argument(
        "--search", help="regular expression to find in the id or species, in any case"
    )
    for name in ("depth", "collected", "latitude", "longitude"):
        kind = datetime.fromisoformat if name == "collected" else float
        group.add_argument(
            f"--{name}",
            nargs=2,
            type=kind,
            default=(None, None),
            metavar=("FROM", "TO"),
        )
    for flag in ("has-images", "has-asv", "has-coordinates"):
        group.add_argument(f"--{flag}", action="store_true")
    return command


def _build_sample_filter(args: Arguments) -> explorer.SampleFilter:
    return explorer.SampleFilter(
        **{
            field.name: getattr(args, field.name)
            for field in fields(explorer.SampleFilter)
        }
    )


def _unified(spark: SparkSession, args: Arguments) -> DataFrame:
    refreshed = IncrementalUnifiedTable(spark, args.unified)
    if refreshed.rows.next_number():
        return unified.prepare_for_analysis(refreshed.read().drop("changed_in"))
    return unified.prepare_for_analysis(inputs.open_table(spark, args.unified))


def _write_or_show(result: DataFrame, path: str | None) -> None:
    if path:
        result.write.parquet(path)
    else:
        result.show()


def _read_checklist(spark: SparkSession, args: Arguments) -> DataFrame | None:
    return inputs.open_table(spark, args.checklist) if args.checklist else None
