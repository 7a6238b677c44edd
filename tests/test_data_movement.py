"""Tests for shuffle volume, partition skew and lossless packing in the count and integration jobs."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from brinelab.jobs import exports, integrate, refresh
from brinelab.jobs.layout import EtlFolder
from brinelab.jobs.refresh import IncrementalUnifiedTable
from brinelab.operators import packing, similarity, unified, validation
from brinelab.operators.cleaning import clean_samples
from brinelab.plans import diversity, etl, learning, streams
from brinelab.sources import commits
from tests.support.builders import (
    DEFAULT_DELIVERED_AT,
    counts,
    make_df,
    image_files,
    make_png_file,
    register,
)
from tests.support.compare import assert_same_rows

COUNT_ROWS = 200_000


@pytest.fixture(scope="module")
def survey(spark, tmp_path_factory) -> str:
    """Create a synthetic data directory: 100 runs of 40 samples, each with 50 counts drawn from 400 features."""
    data_dir = tmp_path_factory.mktemp("survey")
    spark.range(COUNT_ROWS, numPartitions=2).selectExpr(
        "format_string('SAMPLE-%06d', id DIV 50) AS sample_id",
        "format_string('ASV%05d', pmod(xxhash64(id), 400)) AS asv_id",
        "pmod(xxhash64(id, 1), 90) + 1 AS n",
        "format_string('run_%04d.tsv', id DIV 2000) AS asv_table_ref",
        "timestamp_ntz'2023-06-01' AS loaded_at",
    ).write.parquet(f"{data_dir}/asv_counts.parquet")
    taxa = [(f"ASV{k:05}", f"Phylum {k % 5}") for k in range(400)]
    make_df(spark, taxa, "asv_taxonomy").write.parquet(
        f"{data_dir}/asv_taxonomy.parquet"
    )
    return str(data_dir)


def get_shuffle_file_sizes(spark) -> dict[Path, int]:
    """Return the size in bytes of each of the session's current shuffle files."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    try:
        return {
            file: file.stat().st_size
            for root in local_dirs
            for file in Path(root).glob("*/shuffle_*.data")
        }
    except FileNotFoundError:
        return get_shuffle_file_sizes(spark)


def measure_shuffle_bytes_per_row(spark, query, data_dir) -> float:
    """Run a query and return the shuffle bytes written per count row."""
    before = get_shuffle_file_sizes(spark)
    query(spark, data_dir).write.format("noop").mode("append").save()
    return (
        sum(
            size
            for file, size in get_shuffle_file_sizes(spark).items()
            if file not in before
        )
        / COUNT_ROWS
    )


def generate_unordered_counts(seed: int) -> list[tuple]:
    """Generate unordered count rows with duplicate keys across one large run and two small runs."""
    rng = Random(seed)
    runs = rng.choices(["long", "a/b", "short"], [10, 1, 1], k=500)
    samples = [f"S{rng.randrange(30 if run == 'long' else 2)}" for run in runs]
    return [
        (
            s,
            rng.choice("abcdefgZé\uffee🐟"),
            rng.randint(1, 9),
            run,
            DEFAULT_DELIVERED_AT,
        )
        for s, run in zip(samples, runs)
    ]


def test_packing_sums_cells_across_chunks_and_partitions(spark, monkeypatch):
    monkeypatch.setattr(packing, "CHUNK_CELLS", 7)
    rows = [
        *generate_unordered_counts(1),
        *[("S0", "a", 2**61, None, DEFAULT_DELIVERED_AT)] * 2,
    ]
    sums = Counter()
    for sample, feature, n, run, _ in rows:
        sums[run, sample, feature] += n
    packed_df = packing.pack(
        make_df(spark, rows, "asv_counts").repartition(3),
        ["asv_table_ref", "sample_id"],
    )
    groups = packed_df.collect()
    assert len(groups) == len({cell[:2] for cell in sums}) and all(
        row.asv_id == sorted(row.asv_id) for row in groups
    )
    assert_same_rows(
        packing.unpack(packed_df), [(*cell, n) for cell, n in sums.items()]
    )


def test_packing_raises_on_sum_overflow(spark):
    counts_df = make_df(
        spark, [("S", "a", 2**62, "run", DEFAULT_DELIVERED_AT)] * 2, "asv_counts"
    )
    with pytest.raises(PythonException, match="out of bounds"):
        packing.pack(counts_df, ["sample_id"]).collect()


def test_matrix_export_shuffles_sparse_counts_once(spark, survey):
    assert measure_shuffle_bytes_per_row(spark, etl.export_count_matrices, survey) < 18


@pytest.mark.parametrize("lines_per_part", [1, 7])
def test_matrix_part_files_concatenate_in_name_order(spark, tmp_path, lines_per_part):
    rows, expected = generate_unordered_counts(2), []
    for run in ("long", "a/b", "short"):
        sums = Counter(
            (sample, feature)
            for sample, feature, n, name, _ in rows
            if name == run
            for _ in range(n)
        )
        samples, features = [sorted(set(ids)) for ids in zip(*sums)]
        lines = [
            ["sample_id", *features],
            ["taxonomy", *["Chordata" if f == "a" else "unassigned" for f in features]],
        ]
        lines += [
            [sample, *[str(sums[sample, feature]) for feature in features]]
            for sample in samples
        ]
        expected += [
            (run, line_no, "\t".join(cells)) for line_no, cells in enumerate(lines, 1)
        ]

    counts_df = make_df(spark, rows, "asv_counts").repartition(3)
    taxonomy_df = make_df(spark, [("a", "Chordata")], "asv_taxonomy")
    assert_same_rows(
        exports.export_matrices(
            counts_df, taxonomy_df, str(tmp_path / "out"), lines_per_part
        ),
        expected,
    )
    parts = [
        part.read_text() for part in sorted((tmp_path / "out/run=long").glob("part-*"))
    ]
    assert len(parts) > 1 and "".join(parts).splitlines() == [
        text for run, _, text in expected if run == "long"
    ]


def sparse_photo_samples(spark, configure):
    """Return 8,000 samples, one in ten with an image reference, and the file names of half of those images."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    overrides = [
        {"image_ref": None if k % 10 else f"images/{k}.png"} for k in range(8000)
    ]
    names_df = make_df(
        spark, [(f"{k}.png",) for k in range(0, 8000, 20)], "file_name string"
    )
    return clean_samples(register(spark, *overrides)), names_df


def assert_flagged_without_skew(df):
    partition_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.count_if("image_available")
    )
    _, sizes, available = zip(*partition_stats_df.collect())
    assert (sum(sizes), sum(available)) == (8000, 400) and max(sizes) < 2000


def test_null_image_refs_do_not_skew_integration(spark, configure):
    assert_flagged_without_skew(
        unified.with_thumbnails(*sparse_photo_samples(spark, configure))
    )


def test_null_image_refs_do_not_skew_validation(spark, configure):
    assert_flagged_without_skew(
        validation.validate(
            *sparse_photo_samples(spark, configure), flag_duplicates=False
        )
    )


def test_integration_report_counts_rows_joined_without_skew(spark, configure, tmp_path):
    class SkewCheckingFolder(EtlFolder):
        def save_unified(self, df):
            assert_flagged_without_skew(df)
            super().save_unified(df)

    samples_df, names_df = sparse_photo_samples(spark, configure)
    images_df = image_files(
        spark, {name: make_png_file(np.zeros((2, 2))) for (name,) in names_df.collect()}
    )
    matrix_df = make_df(
        spark, [(1, "S1", "5")], "row_no bigint, sample_id string, otu string"
    )
    report = integrate.run_integration(
        samples_df, matrix_df, images_df, SkewCheckingFolder(spark, str(tmp_path))
    )
    assert report == {"rows": 8000, "images_available": 400}


def test_bray_curtis_shuffles_single_tile_runs_twice(spark, survey):
    assert (
        measure_shuffle_bytes_per_row(spark, diversity.bray_curtis_within_run, survey)
        < 25
    )


def test_feature_correlations_shuffle_samples_once(spark, survey):
    assert (
        measure_shuffle_bytes_per_row(spark, diversity.feature_correlations, survey)
        < 22
    )


def test_streaming_diversity_aggregates_packed_counts(spark, survey):
    assert (
        measure_shuffle_bytes_per_row(spark, streams.stream_sample_diversity, survey)
        < 35
    )


@pytest.mark.parametrize("broadcast_rows", [10, 1000])
def test_aggregates_only_requested_keys_regardless_of_broadcast_limit(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(commits, "BROADCAST_ROWS", broadcast_rows)
    table = commits.BucketedCommitTable(
        spark, str(tmp_path), "key", commits.sum_by_key("key")
    )
    table.commit(spark.range(900).selectExpr("id % 300 AS key", "2 AS n"))
    result_df = table.changes_for(spark.range(100).toDF("key"), summarise=table.combine)
    assert_same_rows(result_df, [(key, 6) for key in range(100)])


def test_similarity_search_skips_singleton_buckets(spark, survey):
    assert measure_shuffle_bytes_per_row(spark, diversity.similar_samples, survey) < 24


def test_finds_near_duplicates_across_bucket_shards(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_SHARD_BUCKETS", 100)
    sets = {
        f"S{k}{suffix}": range(30 * k, 30 * k + size)
        for k in range(9)
        for suffix, size in (("a", 20), ("b", 18))
    }
    counts_df = counts(
        spark,
        {name: dict.fromkeys(map(str, features), 1) for name, features in sets.items()},
    )
    expected = [(f"S{k}a", f"S{k}b", 18, 0.9) for k in range(9)]
    assert_same_rows(similarity.similar_samples(counts_df, miss_rate=1e-9), expected)


def test_clustering_shuffles_counts_instead_of_weights(spark, survey):
    assert (
        measure_shuffle_bytes_per_row(spark, learning.community_clusters, survey) < 45
    )


def test_feature_modules_shuffle_samples_once(spark, survey):
    assert measure_shuffle_bytes_per_row(spark, diversity.feature_modules, survey) < 18


def test_drift_shuffles_single_run_samples_once(spark, survey):
    assert (
        measure_shuffle_bytes_per_row(spark, diversity.resequencing_drift, survey) < 14
    )


def test_drift_uses_same_metric_for_controls_and_resequenced_samples(spark):
    rows = [("control", "a", 4, f"run{k}", DEFAULT_DELIVERED_AT) for k in range(20)] + [
        ("control", "b", 4, "odd", DEFAULT_DELIVERED_AT)
    ]
    rows += [
        ("repeat", "a", 1, "run0", DEFAULT_DELIVERED_AT),
        ("repeat", "b", 3, "run0", DEFAULT_DELIVERED_AT),
        ("repeat", "a", 2, "run1", DEFAULT_DELIVERED_AT),
    ]
    expected = [("control", f"run{k}", 21, 4, 0.05) for k in range(20)] + [
        ("control", "odd", 21, 4, 1.0)
    ]
    expected += [("repeat", "run0", 2, 4, 0.75), ("repeat", "run1", 2, 2, 0.75)]
    assert_same_rows(
        similarity.resequencing_drift(make_df(spark, rows, "asv_counts")), expected
    )


def test_null_image_refs_do_not_skew_refresh(spark, configure, tmp_path, monkeypatch):
    samples_df, names_df = sparse_photo_samples(spark, configure)
    images_df = image_files(
        spark, {name: make_png_file(np.zeros((2, 2))) for (name,) in names_df.collect()}
    )
    table = IncrementalUnifiedTable(spark, str(tmp_path))
    committed = []
    monkeypatch.setattr(table.rows, "commit", committed.append)
    table.apply(
        register(
            spark, *[row.asDict() for row in samples_df.select("image_ref").collect()]
        ),
        images=images_df,
    )
    assert_flagged_without_skew(*committed)


@pytest.mark.parametrize(("broadcast_rows", "most_bytes"), [(1_000_000, 50), (100, 45)])
def test_refresh_limits_shuffle_of_late_counts(
    spark, configure, tmp_path, monkeypatch, broadcast_rows, most_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for module in (commits, refresh):
        monkeypatch.setattr(module, "BROADCAST_ROWS", broadcast_rows, raising=False)
    # Use incompressible synthetic counts so that each shuffle writes 8 bytes per count.
    count_exprs = [
        f"string(xxhash64(id, {k}) & {2**63 - 1}) AS asv{k}" for k in range(20)
    ]
    ids_df = spark.range(COUNT_ROWS // len(count_exprs), numPartitions=2)
    matrix_df = ids_df.selectExpr(
        "id AS row_no", "concat('S', id) AS sample_id", *count_exprs
    )
    metadata_df = F.broadcast(register(spark, {}).drop("row_no", "sample_id"))
    table = IncrementalUnifiedTable(spark, str(tmp_path))
    table.apply(matrix_df.select("row_no", "sample_id").crossJoin(metadata_df))

    # Spark cleans up the shuffle files of completed steps, so poll their sizes while the refresh runs.
    before, seen = get_shuffle_file_sizes(spark), {}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(table.apply, matrix=matrix_df)
        while not wait([future], timeout=0.05).done:
            seen |= get_shuffle_file_sizes(spark)
        future.result()
    bytes_per_count = (
        sum(size for file, size in seen.items() if file not in before) / COUNT_ROWS
    )
    assert 8 < bytes_per_count < most_bytes
    assert_same_rows(
        table.read().select(matrix_df.columns),
        [(r[0], r[1], *map(int, r[2:])) for r in matrix_df.collect()],
    )
