"""Check queries that SQL cannot express against brute-force implementations or result invariants."""

import math
from collections import Counter, defaultdict
from itertools import product
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from brinelab.plans import (
    deliveries,
    diversity,
    environment,
    etl,
    explorer,
    quality,
    statistics,
)
from tests.support import brute_force
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    select,
    run_reference_sql,
    read_table_rows,
)


def read_delivered_records(data_dir):
    return [
        (name, record_no, *record, delivered_at)
        for name, delivered_at, text in read_table_rows(data_dir, "sample_files")
        for record_no, record in enumerate(brute_force.read_sheet(text)[2], 1)
    ]


def test_sample_file_statuses(spark, data_dir):
    sheets = [
        (name, *brute_force.read_sheet(text))
        for name, _, text in read_table_rows(data_dir, "sample_files")
    ]
    expected = [
        (name, status, missing_col, len(rows) if status == "ok" else None)
        for name, status, missing_col, rows in sheets
    ]
    assert_same_rows(deliveries.check_sample_files(spark, data_dir), expected)


def test_sample_file_records(spark, data_dir):
    assert_same_rows(
        deliveries.ingest_sample_files(spark, data_dir),
        [r[:-1] for r in read_delivered_records(data_dir)],
    )


def test_upsert_keeps_latest_delivery(spark, data_dir):
    existing = select(
        data_dir,
        "SELECT sample_id, collection_date_parsed, latitude, longitude, depth_m, species, image_ref, asv_table_ref,"
        " received_at, NULL, 'kept' FROM valid_samples ORDER BY received_at, row_no",
    )
    existing = {row[0]: row for row in existing}
    merged = dict(existing)
    sorted_records = sorted(
        read_delivered_records(data_dir), key=lambda record: (record[-1], record[:2])
    )
    for name, _, sample_id, _, *values, _, valid, delivered_at in sorted_records:
        if valid and (
            sample_id not in existing or delivered_at >= existing[sample_id][8]
        ):
            merged[sample_id] = (
                sample_id,
                *values,
                delivered_at,
                name,
                "updated" if sample_id in existing else "inserted",
            )
    assert_same_rows(
        deliveries.upsert_sample_deliveries(spark, data_dir), merged.values()
    )


def test_grid_files_are_catalogued_and_decoded(spark, data_dir):
    files = [
        (name, *brute_force.read_grid_file(data))
        for name, data in read_table_rows(data_dir, "env_files")
    ]
    catalog = [(name, *entry) for name, entries, _ in files for entry in entries]
    cells = [(name, *cell) for name, _, file_cells in files for cell in file_cells]
    assert_same_rows(deliveries.env_file_catalog(spark, data_dir), catalog)
    assert_same_rows(deliveries.ingest_env_files(spark, data_dir), cells, tolerance=0)


def test_file_statistics_match_decoded_values(spark, data_dir):
    cells = (
        deliveries.ingest_env_files(spark, data_dir)
        .toPandas()
        .groupby("var_name")["cell_value"]
    )
    expected = [
        (name, v.count(), v.isna().sum(), v.min(), v.max(), v.mean(), v.std(ddof=0))
        for name, v in cells
    ]
    assert_same_rows(environment.env_file_stats(spark, data_dir), expected)


def test_thumbnails_preserve_aspect_ratio_and_brightness(spark, data_dir):
    thumbnails = {
        row.file_name: row for row in etl.make_thumbnails(spark, data_dir).collect()
    }
    files = read_table_rows(data_dir, "image_files")

    assert len(thumbnails) == len(files)
    for name, _, data in files:
        row = thumbnails[name]
        if brute_force.is_readable(data):
            plane = brute_force.decode_first_channel(data)
            scale = min(1, 400 / max(plane.shape))
            assert (row.status, row.height, row.width, row.error) == (
                "ok",
                *plane.shape,
                None,
            )
            assert max(row.thumb_width, row.thumb_height) == min(400, max(plane.shape))
            assert (
                abs(row.thumb_width - row.width * scale) < 1
                and abs(row.thumb_height - row.height * scale) < 1
            )
            assert row.thumb_mean == pytest.approx(
                plane.mean(), abs=0.51 if scale < 1 else 1e-9
            )
        else:
            assert row[1:-1] == ("failed", None, None, None, None, None) and row.error


def test_otolith_measurements(spark, data_dir):
    expected = []
    for name, _, data in read_table_rows(data_dir, "image_files"):
        if brute_force.is_readable(data):
            mask = np.pad(brute_force.decode_first_channel(data) >= 128, 1)
            area = int(mask.sum())
            perimeter = int(np.diff(mask, axis=0).sum() + np.diff(mask, axis=1).sum())
            if area:
                height, length = [int(np.ptp(axis)) + 1 for axis in mask.nonzero()]
                expected.append(
                    (
                        name,
                        area,
                        length,
                        height,
                        perimeter,
                        length / height,
                        4 * math.pi * area / perimeter**2,
                    )
                )
            else:
                expected.append((name, 0, 0, 0, 0, None, None))
    assert_same_rows(statistics.otolith_measurements(spark, data_dir), expected)


def test_regions_are_connected_components_of_adjacent_cells(spark, data_dir):
    rows_by_cell = defaultdict(list)
    locations = select(
        data_dir, "SELECT row_no, sample_id, latitude, longitude FROM valid_samples"
    )
    for row_no, sample_id, *position in locations:
        rows_by_cell[tuple(math.floor(32 * degrees) for degrees in position)].append(
            (row_no, sample_id)
        )

    expected = []
    for region in brute_force.connected_components(
        rows_by_cell, lambda cell: product(*[(k - 1, k, k + 1) for k in cell])
    ):
        rows = [row for cell in region for row in rows_by_cell[cell]]
        region_summary = min(rows)[0], len(region), len(rows)
        expected += [(*row, *region_summary) for row in rows]
    assert_same_rows(explorer.sampling_regions(spark, data_dir), expected)


def test_grid_gaps_are_filled_from_neighbouring_cells(spark, data_dir):
    expected = brute_force.fill_gaps(read_table_rows(data_dir, "env_grid"))
    assert_same_rows(environment.grid_gap_fill(spark, data_dir), expected)


def test_modules_are_connected_components_of_cooccurring_features(spark, data_dir):
    prevalence = dict(
        select(data_dir, "SELECT asv_id, count(*) FROM abundances GROUP BY ALL")
    )
    cooccurrences = select(
        data_dir,
        "SELECT a.asv_id, b.asv_id, count(*) FROM abundances a JOIN abundances b USING (sample_id)"
        " WHERE a.asv_id <> b.asv_id GROUP BY ALL HAVING count(*) >= 5",
    )
    graph = defaultdict(list)
    for a, b, shared_count in cooccurrences:
        if 4 * shared_count >= prevalence[a] + prevalence[b] - shared_count:
            graph[a].append(b)

    modules = brute_force.connected_components(
        prevalence, lambda feature: graph[feature]
    )
    expected = [
        (feature, len(graph[feature]), min(module), len(module))
        for module in modules
        for feature in module
    ]
    assert_same_rows(diversity.feature_modules(spark, data_dir), expected)


def test_similar_samples_has_no_false_positives_and_high_recall(spark, data_dir):
    sets = sorted(
        select(
            data_dir,
            "SELECT sample_id, list(asv_id) FROM abundances GROUP BY ALL HAVING count(*) >= 10",
        )
    )
    sizes = np.array([len(features) for _, features in sets])
    inverted_index = defaultdict(list)
    true_pairs = set()
    for index, (sample_id, features) in enumerate(sets):
        shared = np.bincount(
            np.concatenate([inverted_index[feature] for feature in features]).astype(
                int
            ),
            minlength=index,
        )
        jaccard = shared / (sizes[:index] + len(features) - shared)
        true_pairs |= {
            (sets[k][0], sample_id, shared[k], jaccard[k])
            for k in np.flatnonzero(jaccard >= 0.8)
        }
        for feature in features:
            inverted_index[feature].append(index)

    actual = collect_rows(diversity.similar_samples(spark, data_dir))
    assert len(actual) == len(set(actual)) and set(actual) <= true_pairs
    assert len(true_pairs) - len(actual) <= max(1, 0.01 * len(true_pairs))


def test_fuzzy_name_matches_minimise_edit_distance(spark, data_dir):
    backbone = sorted(read_table_rows(data_dir, "name_backbone"))
    names = [row[1].strip(brute_force.WHITESPACE).lower() for row in backbone]
    expected = []
    unmatched = select(
        data_dir,
        "SELECT species, name FROM taxon_map WHERE taxon_key IS NULL AND name <> ''",
    )
    for species, name in unmatched:
        distances = brute_force.edit_distances(name, names)
        nearest = int(distances.argmin())
        suggestion = (
            (*backbone[nearest][:3], int(distances[nearest]))
            if distances.min() <= 2
            else (None,) * 4
        )
        expected.append((species, *suggestion))
    assert_same_rows(quality.fuzzy_name_matches(spark, data_dir), expected)


def test_stratified_sample_selects_unbiased_ten_percent_per_species(spark, data_dir):
    strata = dict(
        select(
            data_dir,
            "SELECT species, list(row_no ORDER BY row_no) FROM valid_samples GROUP BY ALL",
        )
    )
    sampled = defaultdict(list)
    for row_no, _, species, group_rows, weight in collect_rows(
        explorer.stratified_sample(spark, data_dir)
    ):
        assert (group_rows, weight) == (
            len(strata[species]),
            group_rows / math.ceil(group_rows / 10),
        )
        sampled[species].append(row_no)

    for species, rows in strata.items():
        selected = set(sampled[species])
        assert selected <= set(rows) and len(selected) == len(
            sampled[species]
        ) == math.ceil(len(rows) / 10)
        assert abs(
            len(selected & set(rows[: len(rows) // 2])) / len(selected) - 0.5
        ) <= 2.5 / math.sqrt(len(selected))


def test_rarefied_counts_are_close_to_expected_values(spark, data_dir):
    eligible = select(
        data_dir,
        "SELECT sample_id, asv_id, n, 1000 * share FROM abundances WHERE sample_total >= 1000",
    )
    abundance = {row[:2]: row[2] for row in eligible}
    draws = collect_rows(diversity.rarefy_counts(spark, data_dir))
    per_sample = Counter()
    per_feature = Counter()
    expected = Counter()
    for sample_id, asv_id, n, n_drawn in draws:
        assert 1 <= n_drawn <= n == abundance[sample_id, asv_id]
        per_sample[sample_id] += n_drawn
        per_feature[asv_id] += n_drawn
    for _, asv_id, _, reads in eligible:
        expected[asv_id] += reads

    assert per_sample == {sample_id: 1000 for sample_id, _ in abundance}
    assert all(
        abs(per_feature[asv_id] - reads) <= 8 * math.sqrt(reads) + 8
        for asv_id, reads in expected.items()
    )
    richness = sum(
        filter(
            None,
            run_reference_sql(data_dir, "rarefied_richness")[
                "expected_richness"
            ].to_pylist(),
        )
    )
    assert abs(len(draws) - richness) <= 5 * math.sqrt(richness)


def test_approximate_quantiles_have_bounded_rank_error(spark, data_dir):
    values = select(
        data_dir,
        "SELECT var_name, list(cell_value) FROM env_grid WHERE isfinite(cell_value) GROUP BY 1",
    )
    values = {name: np.array(cells) for name, cells in values}
    quantiles = collect_rows(environment.approx_grid_quantiles(spark, data_dir))

    assert sorted(row[:2] for row in quantiles) == sorted(
        product(values, (1, 25, 50, 75, 99))
    )
    for name, percentile, cell_count, value in quantiles:
        assert cell_count == len(values[name]) and value in values[name]
        assert (values[name] < value).sum() <= (
            percentile / 100 + 0.001
        ) * cell_count + 1
        assert (values[name] <= value).sum() >= (
            percentile / 100 - 0.001
        ) * cell_count - 1


def test_approximate_richness_is_within_tolerance(spark, data_dir):
    exact = select(
        data_dir,
        "SELECT period, sum(n), count(DISTINCT asv_id), count(DISTINCT sample_id) FROM (SELECT *,"
        " unnest([strftime(loaded_at, '%Y-%m'), strftime(loaded_at, '%Y'), 'all']) AS period"
        " FROM detections) GROUP BY period",
    )
    estimated = collect_rows(diversity.approx_feature_richness(spark, data_dir))
    for estimate, expected in zip(sorted(estimated), sorted(exact), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_differential_abundance_matches_dense_rank_sum_reference(spark, data_dir):
    rows = select(
        data_dir,
        "SELECT depth_m >= 200, sample_id, asv_id, share"
        " FROM first_samples JOIN abundances USING (sample_id) WHERE depth_m IS NOT NULL",
    )
    expected = []
    if len({row[0] for row in rows}) == 2:
        shares = pd.DataFrame(rows).pivot(index=[0, 1], columns=2, values=3).fillna(0)
        ranks = shares.rank()
        n_deep = len(shares.loc[True])
        n_shallow = len(shares.loc[False])
        u_stat = ranks.loc[True].sum() - n_deep * (n_deep + 1) / 2
        z = (
            (u_stat - n_deep * n_shallow / 2)
            / np.sqrt(ranks.var() * n_deep * n_shallow / (n_deep + n_shallow))
        ).fillna(0)
        p = z.map(lambda score: 2 * NormalDist().cdf(-abs(score))).sort_values(
            ascending=False
        )
        q = (p * len(p) / np.arange(len(p), 0, -1)).cummin()
        prevalence = [(shares.loc[group] > 0).sum() for group in (True, False)]
        expected = list(
            pd.concat(
                [*prevalence, u_stat / (n_deep * n_shallow), z, p, q], axis=1
            ).itertuples(name=None)
        )
    assert_same_rows(diversity.differential_abundance(spark, data_dir), expected)
