"""Force the code paths for large or skewed data on small inputs, and check key physical plans."""

from datetime import datetime
from itertools import accumulate, combinations
from random import Random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from brinelab import scratch
from brinelab.operators import (
    components,
    distribution,
    gap_fill,
    images,
    joins,
    ranking,
    similarity,
    taxonomy,
)
from brinelab.operators.explorer import SampleFilter
from brinelab.operators.quantiles import RankSearch, find_values_at_ranks
from brinelab.plans import diversity, environment, explorer, quality, statistics
from brinelab.sources.commits import BUCKETS, BucketedCommitTable, latest_by_key
from tests.support import brute_force
from tests.support.builders import (
    counts,
    make_df,
    image_files,
    make_png_file,
    register,
    samples,
)
from tests.support.compare import assert_same_rows, collect_rows


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def count_shuffles(df, capsys):
    return get_query_plan(df, capsys).count(") Exchange")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_uses_skew_join_against_own_aggregate(
    spark, configure, capsys, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, NULL, id % 500) AS key", "xxhash64(id)"
    )
    joined_df = joins.lookup_join(df, df.groupBy("key").count(), "key", how)
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_query_plan(joined_df, capsys)


@pytest.mark.parametrize("fan_out", [1, 7, 1000])
def test_salted_left_join_matches_unsalted_join(spark, fan_out):
    left_df = make_df(
        spark,
        [("hot", 1), ("hot", 2), ("cold", 3), ("alone", 4), (None, 5)],
        "key string, row bigint",
    )
    right_df = make_df(
        spark,
        list(zip(["hot"] * 40 + [None] * 9 + ["cold"], range(50))),
        "key string, partner bigint",
    )
    actual = joins.salted_left_join(left_df, right_df, "key", "partner", fan_out)
    assert_same_rows(actual, collect_rows(left_df.join(right_df, "key", "left")))


def test_salted_join_spreads_key_skewed_on_both_sides_across_partitions(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(9000).selectExpr("greatest(id, 4999) AS key", "id AS row")
    joined_df = joins.salted_left_join(df, df.toDF("key", "partner"), "key", "partner")
    partition_stats = collect_rows(
        joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.sum(F.col("row") * F.col("partner"))
        )
    )
    _, sizes, checksums = zip(*partition_stats)
    assert sum(sizes) == 5000 * 5000 + 4000 and max(sizes) < sum(sizes) / 2
    assert sum(checksums) == sum(range(5000)) ** 2 + sum(
        k * k for k in range(5000, 9000)
    )


@pytest.mark.parametrize(("seen", "portions"), [(3, 1), (50, 5), (97, 1)])
def test_filter_unseen_files_never_shuffles_file_contents(
    spark, configure, capsys, monkeypatch, seen, portions
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    files_df = spark.range(100).selectExpr(
        "string(id) AS file_name", "id AS file_bytes"
    )
    unseen_batches = list(
        joins.filter_unseen_files(files_df, files_df.filter(F.col("file_bytes") < seen))
    )
    assert len(unseen_batches) == portions and not any(
        count_shuffles(batch, capsys) for batch in unseen_batches
    )
    assert sorted(
        row[1] for batch in unseen_batches for row in collect_rows(batch)
    ) == list(range(seen, 100))


def test_search_decodes_only_images_of_matching_samples(spark, tmp_path, monkeypatch):
    raw_df = register(
        spark,
        {"sample_id": "TQ23-1", "image_ref": "x/wanted.png"},
        {"image_ref": "other.png"},
    )
    raw_df.write.parquet(str(tmp_path / "samples_raw.parquet"))
    images_df = image_files(
        spark,
        dict.fromkeys(
            ["wanted.png", "other.png", "unused.png"], make_png_file(np.zeros((2, 2)))
        ),
    )
    images_df.write.parquet(str(tmp_path / "image_files.parquet"))
    decoded, original_readable = [], images.readable

    def spy_readable(files):
        decoded.extend(collect_rows(files.select("file_name")))
        return original_readable(files)

    monkeypatch.setattr(images, "readable", spy_readable)
    assert collect_rows(
        explorer.search_samples(spark, str(tmp_path)).select("sample_id")
    ) == [("TQ23-1",)]
    assert decoded == [("wanted.png",)]


def test_key_lookup_prunes_buckets(spark, tmp_path):
    table = BucketedCommitTable(spark, str(tmp_path), "id", latest_by_key("id"))
    for df in (spark.range(1000), spark.range(0), spark.range(500, 1500)):
        table.commit(df)
    actual = table.changes_for(spark.range(700, 701))
    assert_same_rows(actual, [(700, 0), (700, 2)])
    assert (
        len(actual.inputFiles()) == 2
        and len(table.changes().inputFiles()) >= 2 * BUCKETS
    )
    assert table.changes_for(spark.range(0)).isEmpty() and table.read().count() == 1500


@pytest.mark.parametrize(
    "query", [environment.grid_first_slice, explorer.explorer_page_index]
)
def test_join_with_small_table_does_not_shuffle(
    spark, configure, data_root, capsys, query
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not count_shuffles(query(spark, str(data_root / "sf0.001")), capsys)


def test_grid_first_slice_pushes_down_step_time_filter(spark, data_root, capsys):
    plan = get_query_plan(
        environment.grid_first_slice(spark, str(data_root / "sf0.001")), capsys
    )
    assert "LessThanOrEqual(step_time" in plan


def test_find_values_at_ranks_is_exact_across_distributions(spark):
    rng = np.random.default_rng(6)
    columns = [
        rng.normal(size=20_000),
        np.append(1e9 + np.arange(5000) * 2.0**-23, [-1e300, np.inf]),
        rng.choice([0.0, 0.0, 1e-30, 7.0], 5000),
    ]
    rows = [
        (position, value)
        for position, column in enumerate(columns)
        for value in column.tolist()
    ]
    searches = [
        RankSearch(k, rank, c.min(), c.max())
        for k, c in enumerate(columns)
        for rank in (0, 1, 2700, len(c) - 1)
    ]
    actual = find_values_at_ranks(
        make_df(spark, rows, "position bigint, value double"), searches
    )
    assert actual == {(k, rank): np.sort(columns[k])[rank] for k, rank, *_ in searches}


def test_broadcast_if_small_respects_max_rows(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for size, expect_broadcast in ((10, True), (11, False)):
        joined_df = joins.lookup_join(
            spark.range(5),
            joins.broadcast_if_small(spark.range(size), max_rows=10),
            "id",
        )
        assert (
            "BroadcastHashJoin" in get_query_plan(joined_df, capsys)
        ) == expect_broadcast


def test_row_numbers_and_prefix_sums_continue_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    groups = {None: range(0, 3000, 2), "few": range(3), "more": range(700)}
    df = make_df(
        spark,
        [(group, k) for group, keys in groups.items() for k in keys],
        "grp string, k bigint",
    )

    ranked_df = ranking.with_row_number(
        df.repartition(5), [F.desc("k")], "place", ["grp"]
    )
    assert_same_rows(
        ranked_df,
        [
            (g, k, rank)
            for g, keys in groups.items()
            for rank, k in enumerate(keys[::-1], 1)
        ],
    )
    sums_df = ranking.with_exclusive_prefix_sum(
        df.repartition(5), ["k"], "k", "before", ["grp"]
    )
    assert_same_rows(
        sums_df,
        [
            (g, *pair)
            for g, ks in groups.items()
            for pair in zip(ks, accumulate(ks, initial=0))
        ],
    )


def test_explode_and_repartition_distributes_lines_and_preserves_positions(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    files_df = spark.sql(
        "VALUES ('long', sequence(1, 5000)), ('bare', array()) AS files(file_name, lines)"
    )
    lines = (
        distribution.explode_and_repartition(files_df, "lines")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted((row.element_no, row.element) for row in lines) == [
        (k, k) for k in range(1, 5001)
    ]
    assert len({row.task for row in lines}) > 4


@pytest.mark.parametrize("by_part", [False, True])
def test_connected_components_on_graph_too_large_for_one_task(spark, by_part):
    rng = Random(1)
    path = rng.sample(range(600), 600)
    edges = [
        *zip(path, path[1:]),
        *[(1000, k) for k in range(1001, 1300)],
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(180)
    ]
    edges_df = make_df(spark, edges, "src bigint, dst bigint").withColumn(
        "part", F.expr("src DIV 200")
    )
    find_components = (
        components.connected_components_by_part
        if by_part
        else components.connected_components
    )

    actual = (
        find_components(edges_df, task_edges=60)
        .groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
    )
    undirected = edges + [edge[::-1] for edge in edges]
    expected = brute_force.connected_components(
        dict(undirected), lambda node: [b for a, b in undirected if a == node]
    )
    assert sorted(nodes for _, nodes in collect_rows(actual)) == sorted(
        map(sorted, expected)
    )


def test_blockwise_bray_curtis_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    reads = rng.integers(1, 9, (40, 12)) * (rng.random((40, 12)) < 0.3)
    reads[:, 0] += ~reads.any(axis=1)
    profiles = {
        f"S{k:02}": {str(f): int(n) for f, n in enumerate(row)}
        for k, row in enumerate(reads)
    }
    expected = [
        (
            "run_1.tsv",
            f"S{i:02}",
            f"S{j:02}",
            int(np.count_nonzero(a * b)),
            np.abs(a - b).sum() / (a + b).sum(),
        )
        for (i, a), (j, b) in combinations(enumerate(reads), 2)
    ]
    assert_same_rows(
        similarity.bray_curtis_within_runs(counts(spark, profiles), block_samples=3),
        expected,
    )


def test_similar_samples_finds_all_duplicate_and_near_duplicate_pairs(spark):
    sets = {f"copy{k}": set(range(20)) for k in range(14)} | {
        f"twin{k}": set(range(1, 21)) for k in range(9)
    }
    sets |= {f"near{k}": {*range(20), 100 + k} for k in range(12)} | {
        "edge": set(range(16)),
        "far": set(range(12)),
    }
    counts_df = counts(
        spark,
        {name: dict.fromkeys(map(str, features), 1) for name, features in sets.items()},
    )
    pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]
    expected = [
        (a, b, overlap, overlap / union)
        for a, b, overlap, union in pairs
        if overlap / union >= 0.8
    ]
    assert_same_rows(
        similarity.similar_samples(counts_df, miss_rate=1e-9, block_samples=3), expected
    )


@pytest.mark.parametrize("sets", [0, 10**4, 10**10])
def test_lsh_params_bound_miss_rate_at_any_size(sets):
    bands, hashes_per_band = similarity.choose_lsh_params(sets, 0.8, 0.001)
    assert (1 - 0.8**hashes_per_band) ** bands <= 0.001


def test_fill_gaps_matches_brute_force_across_tile_boundaries(spark):
    rng = Random(4)
    grid = [
        (
            "t",
            datetime(2023, month, 1),
            y / 8,
            x / 8,
            rng.random() if rng.random() < coverage else None,
        )
        for month, coverage in ((1, 0.9), (2, 0.01))
        for y in range(-12, 12)
        for x in range(-12, 12)
    ]
    assert_same_rows(
        gap_fill.fill_gaps(make_df(spark, grid, "env_grid"), tile_side=4),
        brute_force.fill_gaps(grid),
    )


def test_fuzzy_join_finds_nearest_name_within_max_edit_distance(spark):
    rng = Random(5)
    words = list(
        dict.fromkeys(
            "".join(rng.choices("abë🐟", k=rng.randint(1, 9))) for _ in range(500)
        )
    )
    names, spellings = words[:120], words[120:]
    checklist = make_df(
        spark,
        [(key, name, None, "species", None) for key, name in enumerate(names)],
        "name_backbone",
    )
    actual = taxonomy.suggest_names(
        make_df(spark, [(word,) for word in spellings], "species string"), checklist
    )

    distances = {word: brute_force.edit_distances(word, names) for word in spellings}
    expected = [
        (w, int(d.argmin()), int(d.min())) if d.min() <= 2 else (w, None, None)
        for w, d in distances.items()
    ]
    assert_same_rows(actual.select("species", "taxon_key", "distance"), expected)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch.scratch_path(spark, "job")


def test_sample_filters_are_pushed_down_to_parquet_scan(spark, tmp_path, capsys):
    samples(spark, {}).write.parquet(str(tmp_path / "table"))
    sample_filter = SampleFilter(
        species=["a", "b"], depth=(1, 2), collected=(datetime(2023, 1, 1), None)
    )
    plan = get_query_plan(
        sample_filter.apply(spark.read.parquet(str(tmp_path / "table"))), capsys
    )
    pushed_filters = next(
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    assert all(
        expr in pushed_filters
        for expr in ("In(species", "OrEqual(depth_m", "OrEqual(collection_date_parsed")
    )


@pytest.mark.parametrize(
    "query",
    [
        quality.validation_reason_counts,
        diversity.diversity_vs_depth,
        statistics.depth_histogram,
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_large_columns(
    spark, data_root, capsys, query
):
    plan = get_query_plan(query(spark, str(data_root / "sf0.001")), capsys)
    assert not any(
        word in plan
        for word in (
            "Python",
            "InArrow",
            "Cartesian",
            "NestedLoop",
            "notes",
            "file_bytes",
        )
    )


def test_filter_pushdown_does_not_duplicate_parsing(spark, data_root, capsys):
    assert (
        get_query_plan(
            statistics.monthly_counts(spark, str(data_root / "sf0.001")), capsys
        ).count("regexp_extract")
        == 1
    )


def test_counts_are_partially_aggregated_before_first_shuffle(spark, data_root, capsys):
    plan = get_query_plan(
        diversity.sample_diversity(spark, str(data_root / "sf0.001")), capsys
    )
    assert plan.index("partial_sum") < plan.index(") Exchange")
