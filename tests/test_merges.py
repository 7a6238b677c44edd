"""Tests that persisted tables stay correct when merges are replayed, rebatched or interrupted."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from brinelab import cli
from brinelab.jobs.merges import CurrentSamples, StoredAbundances
from brinelab.sources.commits import CommitTable, latest_by_key, sum_by_key
from tests.support.brute_force import REQUIRED_COLUMNS
from tests.support.builders import (
    DEFAULT_DELIVERED_AT,
    make_arrow_table,
    counts,
    make_df,
    make_register_rows,
    samples,
    make_text_files_df,
)
from tests.support.compare import assert_same_rows


def make_key_value_df(spark, *rows):
    return make_df(spark, rows, "key string, value bigint")


def make_sheet_csv(*sample_depths):
    return "\n".join(
        [
            ",".join(REQUIRED_COLUMNS),
            *[
                f"{sample_id},2023-01-01,1,2,{depth}"
                for sample_id, depth in sample_depths
            ],
        ]
    )


def test_duplicate_and_incomplete_commits_are_ignored(spark, tmp_path):
    table = CommitTable(spark, str(tmp_path), sum_by_key("key"))
    with pytest.raises(FileNotFoundError):
        table.read()
    for commit_number in (0, 1, 1):
        table.commit(make_key_value_df(spark, ("a", 1), (None, 5)), commit_number)
    with pytest.raises((PySparkException, Py4JJavaError), match="executor lost"):
        table.commit(
            spark.range(8).selectExpr(
                "'a' AS key", "IF(id = 7, raise_error('executor lost'), id) AS value"
            )
        )

    assert table.next_number() == 2
    assert_same_rows(table.read(), [("a", 2), (None, 10)])


@pytest.mark.parametrize(
    ("combine", "value"), [(latest_by_key("key"), 4), (sum_by_key("key"), 10)]
)
def test_compaction_preserves_data_and_returns_obsolete_directories(
    spark, tmp_path, combine, value
):
    table = CommitTable(spark, str(tmp_path), combine)
    for rows in ([("a", 1), ("b", 9)], [("a", 2)], [("a", 3)]):
        table.commit(make_key_value_df(spark, *rows))
    obsolete_dirs = table.compact()
    table.commit(make_key_value_df(spark, ("a", 4)))

    assert_same_rows(table.read(), [("a", value), ("b", 9)])
    active_dirs = {file.split("/")[-2] for file in table.read().inputFiles()}
    assert len(obsolete_dirs) == 2 and active_dirs.isdisjoint(
        directory.split("/")[-1] for directory in obsolete_dirs
    )


def test_sample_upserts_are_ordered_by_delivery_time_and_idempotent(spark, tmp_path):
    older_df = make_text_files_df(
        spark,
        {"z.csv": make_sheet_csv(("S1", 1), ("new", 1))},
        DEFAULT_DELIVERED_AT - timedelta(seconds=1),
    )
    newer_df = make_text_files_df(
        spark,
        {
            "a.csv": make_sheet_csv(("S2", 2)),
            "b.csv": make_sheet_csv(("S2", 3), ("S2", "NA"), ("S2", -1)),
        },
    )
    expected = [
        ("S1", 30.0, "Aus bus", None),
        ("S2", None, None, "b.csv"),
        ("new", 1.0, None, "z.csv"),
    ]
    for _ in range(2):
        current_samples = CurrentSamples(spark, str(tmp_path))
        current_samples.start(samples(spark, {}, {}))
        current_samples.merge(older_df.union(newer_df))
        merged_df = current_samples.read().select(
            "sample_id", "depth_m", "species", "source_file"
        )
        assert_same_rows(merged_df, expected)


def test_cli_merges_input_directories(spark, tmp_path):
    initial_tables = {
        "samples": (make_register_rows({}), "samples_raw"),
        "counts": ([("S1", "f", 1, "run", DEFAULT_DELIVERED_AT)], "asv_counts"),
    }
    for dataset, text in (
        ("samples", make_sheet_csv(("new", 5))),
        ("counts", "sample_id\tf\nS1\t10"),
    ):
        initial_path, input_dir = (
            tmp_path / f"{dataset}.parquet",
            tmp_path / f"new-{dataset}",
        )
        pq.write_table(make_arrow_table(*initial_tables[dataset]), initial_path)
        input_dir.mkdir()
        (input_dir / "delivery").write_text(text)
        command = [
            f"merge-{dataset}",
            "--files",
            str(input_dir),
            "--output",
            str(tmp_path / dataset),
        ]
        assert [
            cli.main(command + extra_args)
            for extra_args in ([], [f"--{dataset}", str(initial_path)], [])
        ] == [1, 0, 0]

    current_df = (
        CurrentSamples(spark, str(tmp_path / "samples"))
        .read()
        .select("sample_id", "depth_m")
    )
    assert_same_rows(current_df, [("S1", 30.0), ("new", 5.0)])
    assert_same_rows(
        StoredAbundances(spark, str(tmp_path / "counts")).read(), [("S1", "f", 11, 10)]
    )


def test_matrices_are_merged_exactly_once_and_rejected_files_can_be_resubmitted(
    spark, tmp_path
):
    batches = [
        {"a.tsv": "sample_id\tf\nS\t10", "b.tsv": "id\tf\nS\t100"},
        {"a.tsv": "sample_id\tf\nS\t10", "b.tsv": "sample_id\tf\tg\nS\t100\t7"},
    ]
    for files in (*batches, batches[1]):
        abundances = StoredAbundances(spark, str(tmp_path))
        abundances.start(counts(spark, {"S": {"f": 1}, "T": {"f": 2}}))
        abundances.table.compact()
        abundances.merge(make_text_files_df(spark, files))
    assert_same_rows(
        abundances.read(), [("S", "f", 111, 110), ("S", "g", 7, 7), ("T", "f", 2, 0)]
    )
