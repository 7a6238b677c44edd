"""Tests for the batch jobs, run through the CLI on synthetic raw files."""

import csv
import json
import math
from datetime import datetime
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from brinelab import cli
from brinelab.jobs import acceptance, exports, layout
from brinelab.jobs.layout import EtlFolder
from brinelab.operators.abundance import DIVERSITY
from brinelab.operators.matrix import to_long_counts
from brinelab.operators.unified import panel_columns, prepare_for_analysis
from brinelab.sources import inputs, records
from tests.support.builders import (
    DEFAULT_DELIVERED_AT,
    make_arrow_table,
    counts,
    make_df,
    make_netcdf_file,
    make_png_file,
)
from tests.support.compare import assert_same_rows, collect_rows

HEADER = "sample_id,collection_date,latitude,longitude,depth_m,species,image_ref,asv_table_ref"
SHEET = (
    "\ufeff Sample_ID ,collection_date,latitude,longitude,depth_m,species,image_ref,asv_table_ref,deck notes\r\n"
    'A,2023-01-01,-7.5,85.5,25.1,Aus bus,images/a 1%.png,run.tsv,"net torn, ""cod end""\nlost\\"\r\n'
    "B,2023-01-02,27,63,NA,Cus dus,images/cut.png\r\n"
    "C,2023-02-30,27,63,5,Aus bus,,run.tsv, padded \r\n"
)
MATRIX = "sample_id\tASV001\tASV.2\ntaxonomy\tAlpha\tBeta\nA\t3.9\n"


def run(command, *flags, **paths):
    options = [
        arg
        for name, path in paths.items()
        for arg in (f"--{name.replace('_', '-')}", str(path))
    ]
    return cli.main([command, *options, *flags])


def write_files(directory, files):
    directory.mkdir(exist_ok=True)
    for name, content in files.items():
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return directory


def write_table(path, rows, schema):
    pq.write_table(make_arrow_table(rows, schema), path)
    return path


def stored(path, *columns):
    return sorted(collect_rows(pq.read_table(path, columns=list(columns))))


@pytest.fixture
def field(spark, tmp_path):
    """Write the inputs for an ETL run and return the input and output paths, keyed by CLI option."""
    write_files(tmp_path, {"samples.csv": SHEET, "counts.tsv": MATRIX})
    images_dir = write_files(
        tmp_path / "images",
        {"a 1%.png": make_png_file(np.zeros((500, 20))), "cut.png": b"\x89PNG"},
    )
    paths = {"samples": "samples.csv", "matrix": "counts.tsv", "output": "out"}
    return {
        "images": images_dir,
        **{name: tmp_path / path for name, path in paths.items()},
    }


def test_etl_can_be_rerun_and_feeds_downstream_commands(spark, field, tmp_path, capsys):
    output_dir = field["output"]
    etl_folder = EtlFolder(spark, str(field["output"]))
    checklist_path = write_table(
        tmp_path / "names.parquet",
        [(1, "aus bus", "Aus bus", "species", None)],
        "name_backbone",
    )
    assert run("etl", **field) == 0
    assert run("etl", **field, checklist=checklist_path) == 0

    columns = (
        "sample_id",
        "deck notes",
        "ASV001",
        "ASV.2",
        "has_asv",
        "thumbnail_path",
        "image_available",
    )
    assert stored(output_dir / layout.UNIFIED, *columns) == [
        ("A", 'net torn, "cod end"\nlost\\', 3, 0, True, "thumbnails/a 1%.png", True),
        ("B", None, None, None, False, "thumbnails/cut.png", False),
    ]
    quarantined_df = etl_folder.samples(layout.QUARANTINED).select(
        "sample_id", "deck notes", "invalid_reasons"
    )
    assert collect_rows(quarantined_df) == [
        ("C", " padded ", "invalid_collection_date;image_missing")
    ]
    assert_same_rows(
        etl_folder.thumbnail_store.history(),
        [("a 1%.png", 1, 1, 1), ("cut.png", 2, None, 0)],
    )
    assert spark.table("samples").count() == 2

    provenance = json.loads((output_dir / layout.PROVENANCE).read_text())
    assert provenance["reason_counts"] == {
        "image_missing": 1,
        "invalid_collection_date": 1,
    }
    assert (provenance["total_rows"], provenance["versions"]["spark"]) == (
        3,
        spark.version,
    )
    assert datetime.fromisoformat(provenance["finished_at"]).tzname() == "UTC"
    assert json.loads((output_dir / layout.INTEGRATION_REPORT).read_text()) == {
        "rows": 2,
        "images_available": 1,
    }

    assert run("report", output=output_dir) == 0
    assert list(
        json.loads((output_dir / layout.ACCEPTANCE_REPORT).read_text()).values()
    ) == [2, 1, 0.667, False, True, 1]
    grid_path = write_table(
        tmp_path / "grid.parquet", [("t", None, 0.0, 0.0, 1.0)], "env_grid"
    )
    assert (
        run("audit", samples=field["samples"], grid=grid_path, output=output_dir) == 2
    )
    assert "FAILED  species_match: 0.5" in capsys.readouterr().out

    unified_path = output_dir / layout.UNIFIED
    assert run("summary", "--has-images", unified=unified_path) == 0
    assert (
        run("page", "--search", "cus", "--columns", "species", unified=unified_path)
        == 0
    )
    assert "Cus dus" in capsys.readouterr().out
    assert run("sample", "A", unified=unified_path) == 0
    assert "|ASV001|3  |100.0" in capsys.readouterr().out
    assert (
        run(
            "export",
            "--format",
            "json",
            "--depth",
            "0",
            "30",
            unified=unified_path,
            output=tmp_path / "export",
        )
        == 0
    )
    (exported,) = [
        json.loads(line)
        for part_file in (tmp_path / "export").glob("*.json")
        for line in part_file.open()
    ]
    assert exported["collection_date_parsed"].startswith("2023-01-01T00:00:00")


def test_quality_gate_sets_exit_code_after_outputs_are_written(field, caplog):
    field["matrix"] = field["matrix"].with_name("absent.tsv")
    assert run("ingest", "--enforce", **field) == 2
    assert (
        field["output"] / layout.PROVENANCE
    ).exists() and "no count matrix" in caplog.text
    assert run("ingest", "--enforce", "--threshold", "0.6", **field) == 0


@pytest.mark.parametrize(
    "text", ["sample_id\tASV001\nA\t1\t2\n", "sample_id\tASV001\tASV001\nA\t1\t2\n"]
)
def test_malformed_matrix_does_not_fail_ingest(field, caplog, text):
    field["matrix"].write_text(text)
    assert run("ingest", **field) == 0
    assert (
        "count matrix cannot be read" in caplog.text
        and (field["output"] / layout.CLEANED).exists()
    )


def test_stale_outputs_from_previous_run_are_ignored(
    spark, field, tmp_path, monkeypatch, capsys
):
    checklist_path = write_table(
        tmp_path / "names.parquet",
        [(1, "aus bus", "Aus bus", "species", None)],
        "name_backbone",
    )
    grid_path = write_table(
        tmp_path / "grid.parquet", [("t", None, 0.0, 0.0, 1.0)], "env_grid"
    )
    assert run("ingest", **field, checklist=checklist_path) == run("etl", **field) == 0
    run("audit", samples=field["samples"], grid=grid_path, output=field["output"])
    stdout = capsys.readouterr().out
    assert "image_coverage" in stdout and "species_match" not in stdout

    monkeypatch.setattr(records, "write_csv", lambda *_: 1 / 0)
    assert run("etl", **field) == 1
    assert "finished_at" not in json.loads(
        (field["output"] / layout.PROVENANCE).read_text()
    )


def test_analyse_accepts_any_feature_name_and_prunes_month_partitions(
    spark, field, tmp_path, caplog
):
    field["samples"].write_text(SHEET.replace("2023-01-02", "2023-02-02"))
    field["matrix"].write_text("sample_id\tASV.2\tASV_3a\totu 7\nA\t50\t25\t25\n")
    assert run("etl", **field) == 0
    unified_path = field["output"] / layout.UNIFIED
    assert (
        prepare_for_analysis(spark.read.parquet(str(unified_path)).drop("has_asv"))
        .filter("has_asv")
        .count()
        == 1
    )

    (february_file,) = (unified_path / "stored_month=2023-02").glob("part-*")
    february_file.write_bytes(b"damaged by the test")
    assert (
        run(
            "analyse",
            "--collected",
            "2023-01-01",
            "2023-01-31",
            unified=unified_path,
            output=tmp_path / "some",
        )
        == 0
    )
    diversity = stored(tmp_path / "some/diversity", "sample_id", "depth_m", *DIVERSITY)
    assert_same_rows(diversity, [("A", 25.1, 1.5 * math.log(2), 0.625, 3, 100)])
    assert stored(tmp_path / "some/species_counts", "species", "samples") == [
        ("Aus bus", 1)
    ]
    assert stored(tmp_path / "some/histograms", "samples") == [(1,)] * 3
    assert ("otu 7", 25.0) in stored(tmp_path / "some/statistics", "column_name", "q50")

    assert (
        run(
            "analyse",
            "--collected",
            "2001-01-01",
            "2001-01-31",
            unified=unified_path,
            output=tmp_path / "none",
        )
        == 0
    )
    assert "keep no rows" in caplog.text


def test_feature_columns_of_third_party_table_are_detected_by_prefix(spark):
    df = spark.sql(
        "SELECT 1D AS latitude, 2D AS longitude, 'run' AS asv_table_ref, '97' AS `ASV.2`, NULL AS asv_3a"
    )
    assert panel_columns(df) == ["ASV.2", "asv_3a"]
    assert collect_rows(prepare_for_analysis(df).select("`ASV.2`", "has_asv")) == [
        (97, True)
    ]


def test_published_table_resolves_from_output_folder_and_is_read_only(
    spark, field, tmp_path
):
    assert (
        run(
            "ingest",
            "--table",
            "catch",
            samples=field["samples"],
            output=field["output"],
        )
        == 0
    )
    spark.sql("DROP TABLE catch")
    with pytest.raises(AnalysisException):
        run("sql", "INSERT INTO catch SELECT * FROM catch", folder=field["output"])
    assert (
        run(
            "sql",
            "SELECT sample_id, depth_m FROM catch",
            folder=field["output"],
            output=tmp_path / "answer",
        )
        == 0
    )
    assert stored(tmp_path / "answer", "sample_id", "depth_m") == [
        ("A", 25.1),
        ("B", None),
    ]
    assert run("sql", "SELECT 1", folder=tmp_path) == 1


def test_audits_names_against_taxon_map_stored_as_single_json_object(
    spark, field, tmp_path, caplog
):
    entries = {
        'A. "b"': {"taxon_key": 7, "accepted_name": "Aë"},
        " ": {"match": None},
        "Aus bus": {"error": "timeout"},
    }
    path = tmp_path / "map.json"
    path.write_text(json.dumps(entries | {"null": None}, indent=2))
    species_df = make_df(
        spark,
        [(name,) for name in [*entries, 'a. "b"', "null", "null", None]],
        "species string",
    )
    expected = [
        ('A. "b"', "matched", 7, "Aë"),
        (" ", "blank", None, None),
        ("Aus bus", "error", None, None),
    ]
    expected += [(name, "absent", None, None) for name in ('a. "b"', "null")]
    assert_same_rows(
        acceptance.audit_saved_names(species_df, str(path)),
        [(*row, 0.6, False) for row in expected],
    )

    assert run("audit-names", samples=field["samples"], taxon_map=path) == 2
    assert (
        run("audit-names", samples=field["samples"], taxon_map=tmp_path / "absent.json")
        == 0
    )
    assert "names are not checked" in caplog.text


def test_integrate_accepts_cleaned_samples_from_any_path(field, tmp_path):
    assert run("ingest", samples=field["samples"], output=tmp_path / "first") == 0
    field |= {
        "samples": tmp_path / "first" / layout.CLEANED,
        "images": tmp_path / "no-photos-yet",
    }
    assert run("integrate", **field) == 0
    columns = "sample_id", "depth_m", "collection_date_parsed", "image_available"
    unified_rows = stored(field["output"] / layout.UNIFIED, *columns)
    assert unified_rows == [
        ("A", 25.1, datetime(2023, 1, 1), False),
        ("B", None, datetime(2023, 1, 2), False),
    ]


def test_missing_inputs_and_columns_fail_before_writing_output(field, tmp_path, caplog):
    write_files(tmp_path, {"narrow.csv": HEADER.replace("species,", "") + "\nA\n"})
    assert run("ingest", **field | {"samples": tmp_path / "absent.csv"}) == 1
    assert run("ingest", **field | {"samples": tmp_path / "narrow.csv"}) == 1
    assert "no column 'species'" in caplog.text
    assert run("integrate", **field | {"matrix": tmp_path / "absent.tsv"}) == 1
    assert (
        run(
            "integrate",
            matrix=field["matrix"],
            images=field["images"],
            output=field["output"],
        )
        == 1
    )
    assert not field["output"].exists()


def test_etl_logs_name_of_failed_job(field, caplog):
    field["matrix"].write_text("id\tASV001\nA\t1\n")
    assert run("etl", **field) == 1
    assert "The job integrate_samples failed" in caplog.text
    assert (field["output"] / layout.CLEANED).exists() and not (
        field["output"] / layout.UNIFIED
    ).exists()


@pytest.mark.parametrize("multiline", [True, False])
def test_rejects_sheets_with_extra_fields_or_mismatched_headers(
    spark, tmp_path, multiline
):
    extra_fields_dir = write_files(
        tmp_path / "long", {"a.csv": 'x,y\n1\n2,"3,4"\n5,6,7\n'}
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="more cells than the header: 5"
    ):
        inputs.open_samples(spark, str(extra_fields_dir), multiline).count()
    mismatched_headers_dir = write_files(
        tmp_path / "mixed", {"a.csv": "x,y\n1,2\n", "b.csv": "y,x\n1,2\n"}
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="CSV header does not conform"
    ):
        inputs.open_samples(spark, str(mismatched_headers_dir), multiline).collect()


def test_matrix_read_in_multiple_splits_drops_only_taxonomy_row(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    lines = [
        "sample_id\tASV1",
        "taxonomy\tAlpha",
        *[f'"S{k}\t{k}' for k in range(1, 300)],
    ]
    write_files(tmp_path, {"counts.tsv": "\r\n".join(lines)})
    counts_df = to_long_counts(
        inputs.open_matrix(spark, str(tmp_path / "counts.tsv"))
    ).drop("row_no")
    assert_same_rows(counts_df, [("ASV1", f'"S{k}', k, "Alpha") for k in range(1, 300)])


def test_acceptance_report_handles_empty_folder_and_rounds_valid_rate(spark, tmp_path):
    etl_folder = EtlFolder(spark, str(tmp_path))
    acceptance.write_acceptance_report(etl_folder)
    assert list(
        json.loads((tmp_path / layout.ACCEPTANCE_REPORT).read_text()).values()
    ) == [0, 0, 0, False, False, None]

    for output_name, row_count in ((layout.CLEANED, 9496), (layout.QUARANTINED, 504)):
        records.write_csv(
            spark.range(row_count).selectExpr("id", "'two\nlines' AS notes"),
            etl_folder.path(output_name),
        )
    assert list(acceptance.write_acceptance_report(etl_folder).values())[:4] == [
        9496,
        504,
        0.95,
        True,
    ]


@pytest.mark.parametrize(
    ("file_format", "read"), [("csv", records.read_csv), ("json", records.read_json)]
)
def test_exports_round_trip_losslessly(spark, tmp_path, file_format, read):
    rng, path = Random(0), str(tmp_path / "export")
    texts = [
        "".join(rng.choices("\",\\\n\r \t#a'\0\ufeff\x85\u2028🐟", k=rng.randint(1, 6)))
        for _ in range(3000)
    ]
    rows = [
        (
            text,
            rng.choice([None, *texts[:9]]),
            rng.random(),
            DEFAULT_DELIVERED_AT.replace(microsecond=1),
        )
        for text in texts
    ]
    df = make_df(
        spark, rows, "first string, second string, number double, time timestamp_ntz"
    )
    exports.export_rows(df, path, file_format)
    assert_same_rows(read(spark, path, df.schema), rows, tolerance=0)

    with pytest.raises(AnalysisException, match="already exists"):
        exports.export_rows(df, path, file_format)


def test_exported_csv_is_readable_by_standard_parser(spark, tmp_path):
    rows = [('a "b", c\\', None), (" x\ry", "two\nlines")]
    exports.export_rows(
        make_df(spark, rows, "first string, second string").coalesce(1),
        str(tmp_path / "export"),
    )
    (part_file,) = (tmp_path / "export").glob("*.csv")
    assert list(csv.reader(part_file.open(newline=""))) == [
        ["first", "second"],
        ['a "b", c\\', ""],
        [" x\ry", "two\nlines"],
    ]


def test_exported_matrices_round_trip(spark, tmp_path):
    rows = [
        ("B", "f2", 3, "one", DEFAULT_DELIVERED_AT),
        *[("A", "f1", 1, "one", DEFAULT_DELIVERED_AT)] * 2,
        ("A", "f3", 4, "../2", DEFAULT_DELIVERED_AT),
    ]
    input_paths = {
        "counts": write_table(tmp_path / "counts.parquet", rows, "asv_counts"),
        "taxonomy": write_table(
            tmp_path / "taxa.parquet", [("f1", "Alpha")], "asv_taxonomy"
        ),
    }
    assert run("export-matrices", **input_paths, output=tmp_path / "matrices") == 0
    (matrix_file,) = (tmp_path / "matrices" / "run=one").glob("part-*")
    assert (
        matrix_file.read_text()
        == "sample_id\tf1\tf2\ntaxonomy\tAlpha\tunassigned\nA\t2\t0\nB\t0\t3\n"
    )

    assert (
        run("load-matrices", files=tmp_path / "matrices", output=tmp_path / "loaded")
        == 0
    )
    loaded_rows = stored(tmp_path / "loaded/counts", "sample_id", "asv_id", "n")
    assert loaded_rows == [("A", "f1", 2), ("A", "f3", 4), ("B", "f2", 3)]


def test_matrix_split_across_part_files_is_fully_read_by_both_loaders(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    cells = [(f"S{k:04}", f"f{k % 3}", k) for k in range(1, 6001)]
    counts_df = counts(
        spark, {sample: {feature: n} for sample, feature, n in cells}, run="big"
    )
    exported_df = exports.export_matrices(
        counts_df, make_df(spark, [], "asv_taxonomy"), str(tmp_path / "out")
    )
    part_files = sorted((tmp_path / "out/run=big").glob("part-*"))
    lines = "".join(part_file.read_text() for part_file in part_files).splitlines()
    assert len(part_files) > 1 and [line[:5] for line in lines[2:]] == [
        sample for sample, _, _ in cells
    ]
    assert_same_rows(
        exported_df, [("big", line_no, line) for line_no, line in enumerate(lines, 1)]
    )

    for name, input_dir in (
        ("all", tmp_path / "out"),
        ("one", tmp_path / "out/run=big"),
    ):
        assert run("load-matrices", files=input_dir, output=tmp_path / name) == 0
        assert stored(tmp_path / name / "counts", "sample_id", "asv_id", "n") == cells
        assert stored(tmp_path / name / "rejected_files", "file_name") == []
    loaded_df = to_long_counts(inputs.open_matrix(spark, str(tmp_path / "out/run=big")))
    assert_same_rows(loaded_df.select("sample_id", "asv_id", "n"), cells)


def test_load_commands_ingest_directories_and_report_rejected_files(spark, tmp_path):
    sheets_dir = write_files(
        tmp_path / "sheets",
        {"good.csv": SHEET, "open.csv": HEADER + '\n"A', "latin1.csv": b"\xe9"},
    )
    assert run("load-sheets", files=sheets_dir, output=tmp_path / "a") == 0
    assert stored(tmp_path / "a/valid_records", "record_no", "sample_id") == [
        (1, "A"),
        (2, "B"),
    ]
    quarantined_rows = stored(
        tmp_path / "a/invalid_records", "file_name", "invalid_reasons"
    )
    assert quarantined_rows == [("good.csv", "invalid_collection_date")]
    assert stored(tmp_path / "a/rejected_files", "file_name", "status") == [
        ("latin1.csv", "missing_column"),
        ("open.csv", "malformed"),
    ]

    matrices_dir = write_files(
        tmp_path / "matrices",
        {"id.tsv": "id\tf", "long.tsv": "sample_id\nA\t1", "blank.tsv": "\n"},
    )
    assert run("load-matrices", files=matrices_dir, output=tmp_path / "b") == 0
    assert stored(tmp_path / "b/rejected_files", "status") == [
        ("empty",),
        ("line_too_long",),
        ("wrong_header",),
    ]

    coords = {name: ((name,), np.array([1.0]), {}) for name in ("lat", "lon")}
    valid_netcdf = make_netcdf_file(
        {**coords, "depth": (("lat", "lon"), np.array([[4.0]]), {})}
    )
    grids_dir = write_files(
        tmp_path / "grids", {"sound.nc": valid_netcdf, "cut.nc": valid_netcdf[:-1]}
    )
    assert run("load-grids", files=grids_dir, output=tmp_path / "c") == 0
    assert stored(tmp_path / "c/grid", "file_name", "var_name", "cell_value") == [
        ("sound.nc", "depth", 4.0)
    ]
    assert stored(tmp_path / "c/rejected_files", "file_name", "status") == [
        ("cut.nc", "unreadable")
    ]


def test_cli_runs_predefined_query(spark, data_root, tmp_path):
    assert (
        run("query", "top_species", data=data_root / "sf0.001", output=tmp_path / "top")
        == 0
    )
    assert stored(tmp_path / "top", "species_rank") == [
        (rank,) for rank in range(1, 11)
    ]
