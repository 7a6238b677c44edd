"""Test the ML models for holdout accuracy, agreement with brute-force references and degenerate input."""

from collections import Counter
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from brinelab.models import communities, habitat, panel, species
from brinelab.operators.abundance import abundances
from brinelab.operators.ranking import assign_compact_ids
from brinelab.plans import learning
from brinelab.plans.collection import Collection
from tests.support import brute_force
from tests.support.builders import counts, make_df, image_files, make_png_file, samples
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    select,
    read_table_rows,
)

CUTOFF = date(2024, 1, 1)
BEFORE_CUTOFF_FILTER = "collection_date_parsed < '2024-01-01'"
ON_CUTOFF_OVERRIDES = {"collection_date": "2024-01-01"}
PANEL_SCHEMA = "row_no bigint, sample_id string, a bigint, b bigint"


@pytest.fixture(scope="module")
def larger_dir(data_root):
    return str(data_root / "sf0.01")


def hellinger_transform(rows):
    reads = pd.DataFrame(rows, columns=["key", "feature", "n"]).pivot(
        index="key", columns="feature", values="n"
    )
    return np.sqrt(reads.fillna(0).div(reads.sum(axis=1), axis=0).astype(float))


def rows_to_predict(rows):
    """Return the top ten classes and the (id, split, species) rows to predict, given (id, species, is_train) rows."""
    class_counts = Counter(
        name for _, name, is_train in rows if is_train and name is not None
    )
    classes = sorted(class_counts, key=lambda name: (-class_counts[name], name))[:10]
    expected = [
        (sample_id, "unlabelled", None)
        for sample_id, name, _ in rows
        if name is None and classes
    ]
    return classes, expected + [
        (key, "test", name)
        for key, name, is_train in rows
        if name in classes and not is_train
    ]


def test_clustering_converges_with_correct_centroid_distances(spark, data_dir):
    profiles = hellinger_transform(
        select(data_dir, "SELECT sample_id, asv_id, n FROM abundances")
    )
    actual = (
        learning.community_clusters(spark, data_dir)
        .toPandas()
        .set_index("sample_id")
        .sort_index()
    )
    assert list(actual.index) == list(profiles.index)
    if len(actual):
        centroids = profiles.groupby(actual["cluster_no"]).mean()
        distances = np.stack(
            [
                np.linalg.norm(profiles - centroid, axis=1)
                for centroid in centroids.to_numpy()
            ],
            axis=1,
        )
        assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
        np.testing.assert_array_equal(
            actual["asv_count"], np.count_nonzero(profiles, axis=1)
        )
        np.testing.assert_allclose(
            actual["distance"],
            np.choose(actual["cluster_no"] - 1, distances.T),
            atol=1e-5,
        )
        assert np.mean(distances.argmin(axis=1) + 1 == actual["cluster_no"]) >= 0.98
        assert (
            np.square(actual["distance"]).sum()
            <= 0.97 * np.square(profiles - profiles.mean()).to_numpy().sum()
        )


def test_ordination_matches_svd(spark, data_dir):
    profiles = hellinger_transform(
        select(data_dir, "SELECT row_no, asv_id, n FROM panel_counts WHERE n > 0")
    )
    expected = []
    if len(profiles):
        centred = (profiles - profiles.mean()).to_numpy()
        _, singular_values, axes = np.linalg.svd(centred, full_matrices=False)
        axes = np.array(
            [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]]
        )
        variance_ratios = singular_values[:2] ** 2 / np.sum(singular_values**2)
        expected = [
            (row_no, *scores, *variance_ratios)
            for row_no, scores in zip(profiles.index, centred @ axes.T)
        ]
    assert_same_rows(
        learning.community_ordination(spark, data_dir).drop("sample_id"), expected
    )


def test_species_predictions_cover_exactly_holdout_and_unlabelled_samples(
    spark, data_dir
):
    from_clause = "first_samples SEMI JOIN abundances USING (sample_id)"
    classes, expected = rows_to_predict(
        select(
            data_dir,
            f"SELECT sample_id, species, {BEFORE_CUTOFF_FILTER} FROM {from_clause}",
        )
    )

    actual = collect_rows(learning.species_from_counts(spark, data_dir))
    assert_same_rows([row[:3] for row in actual], expected)
    assert all(
        predicted in classes and 0 < confidence <= 1
        for *_, predicted, confidence in actual
    )


def test_otolith_predictions_cover_exactly_holdout_and_unlabelled_samples(
    spark, data_dir
):
    readable = {
        name
        for name, _, data in read_table_rows(data_dir, "image_files")
        if brute_force.is_readable(data)
    }
    from_clause = "first_samples WHERE image_ref IS NOT NULL"
    rows = select(
        data_dir,
        f"SELECT sample_id, species, {BEFORE_CUTOFF_FILTER}, image_name FROM {from_clause}",
    )
    classes, expected = rows_to_predict([row[:3] for row in rows if row[3] in readable])

    actual = collect_rows(learning.species_from_otoliths(spark, data_dir))
    assert_same_rows([row[:3] for row in actual], expected)
    assert all(predicted in classes for *_, predicted in actual)


def test_depth_estimates_cover_exactly_holdout_and_missing_depth_samples(
    spark, data_dir
):
    expected = select(
        data_dir,
        "SELECT sample_id, IF(depth_m IS NULL, 'missing', 'test'), depth_m"
        f" FROM first_samples SEMI JOIN panel_rows USING (sample_id) WHERE depth_m IS NULL OR NOT {BEFORE_CUTOFF_FILTER}",
    )
    actual = collect_rows(learning.impute_depth(spark, data_dir))
    assert_same_rows([row[:3] for row in actual], expected)
    assert all(0 <= estimate < np.inf for *_, estimate in actual)


def test_habitat_map_scores_every_cell_for_top_ten_species_sampled_at_sea(
    spark, data_dir
):
    is_sea = dict(
        select(
            data_dir,
            "SELECT (cell_y, cell_x), count(cell_value) > 0 FROM grid_values GROUP BY ALL",
        )
    )
    sample_cells = select(
        data_dir,
        "SELECT species, (floor(8 * latitude), floor(8 * longitude)) FROM first_samples",
    )
    occurrences = Counter(
        (name, cell)
        for name, cell in sample_cells
        if name is not None and is_sea.get(cell)
    )
    classes, _ = rows_to_predict(
        [(None, name, True) for name, _ in occurrences.elements()]
    )
    expected = [
        (name, (y + 0.5) / 8, (x + 0.5) / 8, occurrences[name, (y, x)])
        for name in classes
        for y, x in is_sea
    ]

    actual = collect_rows(learning.species_habitat_map(spark, data_dir))
    assert_same_rows([(*row[:3], row[5]) for row in actual], expected)
    assert all(
        0 <= score <= is_sea[8 * lat - 0.5, 8 * lon - 0.5]
        for _, lat, lon, _, score, _ in actual
    )


@pytest.mark.parametrize(
    "query", [learning.species_from_counts, learning.species_from_otoliths]
)
def test_species_holdout_accuracy_meets_threshold(spark, larger_dir, query):
    holdout = query(spark, larger_dir).where("split_name = 'test'").toPandas()
    assert (
        len(holdout) > 100
        and np.mean(holdout["species"] == holdout["predicted_species"]) >= 0.75
    )


def test_depth_holdout_rmsle_beats_constant_baseline(spark, larger_dir):
    holdout = (
        learning.impute_depth(spark, larger_dir).where("split_name = 'test'").toPandas()
    )
    y_true = np.log1p(holdout["depth_m"])
    y_pred = np.log1p(holdout["predicted_depth_m"])
    assert np.sqrt(np.mean(np.square(y_true - y_pred))) <= 0.65 * y_true.std()


def test_habitat_map_recovers_synthetic_niches_in_holdout_cells(spark):
    rng = np.random.default_rng(0)
    cells = [
        ((y + 0.5) / 8, (x + 0.5) / 8, *rng.normal(size=2).tolist())
        for y in range(20)
        for x in range(20)
    ]
    grid = [
        (name, None, lat, lon, value)
        for lat, lon, *values in cells
        for name, value in zip(("t", "noise"), values)
    ]
    optima = {"cold": -1.2, "mild": 0.0, "warm": 1.2}
    labels = [
        min(optima, key=lambda name: abs(t - optima[name]) + rng.normal(0, 0.3))
        for _, _, t, _ in cells
    ]
    observed = pd.DataFrame(
        [(*cell[:2], name) for cell, name in zip(cells, labels)],
        columns=["lat", "lon", "found"],
    )

    train_df = spark.createDataFrame(observed[::2]).toDF(
        "latitude", "longitude", "species"
    )
    scores = habitat.predict_habitat_suitability(
        train_df, make_df(spark, grid, "env_grid")
    ).toPandas()
    assert len(scores) == len(optima) * len(cells)
    for name, holdout in observed[1::2].merge(scores).groupby("species"):
        suitability = holdout["suitability"].to_numpy()
        present = holdout["found"] == name
        assert (
            np.greater.outer(suitability[present], suitability[~present]).mean() >= 0.85
        )


def test_habitat_map_holdout_error_is_comparable_to_class_prior_baseline(
    spark, larger_dir
):
    # Species are independent of location in this dataset, so the best a model can do is avoid overfitting.
    data = Collection(spark, larger_dir)
    is_train = F.year("collection_date_parsed") < 2024
    scores = habitat.predict_habitat_suitability(
        data.first_samples().where(is_train), data["env_grid"]
    ).toPandas()
    centres = [
        f"(floor(8 * {name}) + 0.5D) / 8 AS {name[:3]}"
        for name in ("latitude", "longitude")
    ]
    holdout = (
        data.first_samples()
        .where(~is_train)
        .selectExpr("species AS found", *centres)
        .dropna()
        .toPandas()
    )

    scored = holdout.merge(scores[scores["expected_share"] > 0])
    present = (scored["found"] == scored["species"]).astype(float)
    baseline_mse = np.square(
        present - present.groupby(scored["species"]).transform("mean")
    ).mean()
    assert np.square(present - scored["expected_share"]).mean() <= 1.03 * baseline_mse


def test_habitat_suitability_follows_temperature_and_is_zero_on_land(spark):
    grid = [
        ("t", datetime(2023, 1, 1), 0.0, x / 8, float(x) if x < 20 else None)
        for x in range(21)
    ]
    rows = [
        {
            "latitude": "0",
            "longitude": str(x / 8),
            "species": "warm" if x > 9 else "cold",
        }
        for x in range(0, 20, 2)
    ]
    scores_df = habitat.predict_habitat_suitability(
        samples(spark, *rows), make_df(spark, grid, "env_grid")
    ).where("species = 'warm'")
    *sea_scores, land_score = [
        row.suitability for row in scores_df.orderBy("lon").collect()
    ]
    assert max(sea_scores[:7]) < 0.3 and min(sea_scores[12:]) > 0.6 and land_score == 0


@pytest.mark.parametrize(
    ("names", "shares"),
    [("", {}), ("a", {"a": 1.0}), ("abbb", {"a": 0.25, "b": 0.75})],
    ids=["none", "one", "two"],
)
def test_habitat_model_returns_class_priors_for_constant_features(spark, names, shares):
    grid_df = make_df(
        spark, [("t", None, 0.0, x / 8, 5.0) for x in range(2)], "env_grid"
    )
    samples_df = samples(
        spark,
        *[{"latitude": "0", "longitude": "0", "species": name} for name in names],
        {},
    )
    scores_df = habitat.predict_habitat_suitability(samples_df, grid_df).select(
        "species", "expected_share", "suitability"
    )
    assert_same_rows(
        scores_df,
        [(name, share, 0.5) for name, share in shares.items()] * 2,
        tolerance=1e-3,
    )


def test_clusters_do_not_depend_on_partitioning(spark, configure, data_root):
    abundances_df = Collection(spark, str(data_root / "sf0.001")).abundances()
    expected = collect_rows(communities.cluster_communities(abundances_df))
    configure({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(
        communities.cluster_communities(abundances_df.repartition(5, "asv_id")),
        expected,
        tolerance=0,
    )


def test_rare_profiles_form_singleton_clusters(spark):
    profiles = {f"S{k}": {"common": k} for k in range(1, 200)}
    profiles |= {f"R{k}": {"common": 10**9, str(k): 1} for k in range(5)}
    actual = communities.cluster_communities(
        abundances(counts(spark, profiles))
    ).collect()
    assert sorted(Counter(row.cluster_no for row in actual).values()) == [
        1,
        1,
        1,
        1,
        1,
        199,
    ]


def test_clustering_avoids_feature_collisions_in_high_dimensions(spark):
    wide_profile = {f"f{k}": 1 for k in range(70_000)}
    ids_df = assign_compact_ids(
        make_df(spark, [(name,) for name in wide_profile], "asv_id string"),
        "asv_id",
        16,
        "number",
    )
    # These two features would collide if there were only 2^16 dimensions.
    colliding_features = [
        name
        for (name,) in collect_rows(
            ids_df.where("number IN (0, 65536)").select("asv_id")
        )
    ]
    profiles = {"wide": wide_profile} | {
        name: {name: 1} for name in [*colliding_features, "f1", "f2", "f3"]
    }
    actual = communities.cluster_communities(abundances(counts(spark, profiles)))
    assert_same_rows(
        actual.select("cluster_no", "distance"),
        [(cluster_no, 0.0) for cluster_no in range(1, 7)],
        1e-5,
    )


def test_habitat_model_handles_hundreds_of_variables(spark):
    grid = [
        (f"v{k:03}", None, 0.0, x / 8, float(x if k == 299 else 1))
        for k in range(300)
        for x in range(4)
    ]
    rows = [
        {
            "latitude": "0",
            "longitude": str(x / 8),
            "species": "east" if x > 1 else "west",
        }
        for x in range(4)
    ]
    scores_df = habitat.predict_habitat_suitability(
        samples(spark, *rows), make_df(spark, grid, "env_grid")
    ).where("species = 'east'")
    assert [row.suitability > 0.5 for row in scores_df.orderBy("lon").collect()] == [
        False,
        False,
        True,
        True,
    ]


@pytest.mark.parametrize("others", [0, 2, 40])
def test_clustering_treats_duplicate_profiles_as_one_point(spark, others):
    profiles = {f"copy{k}": {"a": k, "b": 2 * k} for k in range(1, 100)}
    profiles |= {f"other{k}": {f"type{k % 5}": 9, f"own{k}": 1} for k in range(others)}
    actual = communities.cluster_communities(
        abundances(counts(spark, profiles))
    ).collect()
    assert (
        len({row.cluster_no for row in actual if row.sample_id.startswith("copy")}) == 1
    )
    assert {row.cluster_no for row in actual} == set(range(1, min(others + 1, 6) + 1))


def test_holdout_labels_do_not_leak_into_training(spark):
    samples_df = samples(
        spark,
        {"species": "A"},
        {"species": "B"},
        *[{"species": "A", **ON_CUTOFF_OVERRIDES}] * 5,
        {"species": None},
    )
    profiles = {
        "S1": {"a": 1},
        **{f"S{k}": {"b": 1} for k in range(2, 8)},
        "S8": {"unseen": 1},
    }
    actual = collect_rows(
        species.predict_from_counts(
            samples_df, abundances(counts(spark, profiles)), CUTOFF
        )
    )
    assert {row[1:4] for row in actual} == {
        ("test", "A", "B"),
        ("unlabelled", None, "A"),
    }


def test_blank_images_are_predicted_as_majority_class(spark):
    overrides = [
        {"species": name, "image_ref": "blank.png"} for name in ("A", "B", "B", None)
    ]
    samples_df = samples(
        spark, *overrides, {"species": None, "image_ref": "broken.png"}
    )
    images_df = image_files(
        spark, {"blank.png": make_png_file(np.zeros((4, 4))), "broken.png": b""}
    )
    assert collect_rows(
        species.predict_from_otoliths(samples_df, images_df, CUTOFF)
    ) == [("S4", "unlabelled", None, "B")]


@pytest.mark.parametrize(("training", "estimate"), [([], None), ([{}], 30.0)])
def test_depth_estimation_handles_insufficient_training_data(spark, training, estimate):
    samples_df = samples(
        spark, {"depth_m": None}, {"depth_m": "500", **ON_CUTOFF_OVERRIDES}, *training
    )
    panel_df = make_df(spark, [(k, f"S{k}", k - 2, 0) for k in (1, 2, 3)], PANEL_SCHEMA)
    expected = [("S1", "missing", None, estimate), ("S2", "test", 500.0, estimate)]
    assert_same_rows(panel.estimate_depths(samples_df, panel_df, CUTOFF), expected)


def test_depth_estimation_returns_log_scale_mean_for_constant_features(spark):
    samples_df = samples(spark, {"depth_m": "0"}, {"depth_m": "99"}, {"depth_m": None})
    panel_df = make_df(spark, [(k, f"S{k}", 0, 0) for k in (1, 2, 3)], PANEL_SCHEMA)
    assert_same_rows(
        panel.estimate_depths(samples_df, panel_df, CUTOFF),
        [("S3", "missing", None, 9.0)],
    )


def test_ordination_without_variance_is_all_zero(spark):
    panel_df = make_df(
        spark, [(1, "A", 1, 2), (2, None, 7, 14), (3, "C", 0, -1)], PANEL_SCHEMA
    )
    assert_same_rows(
        panel.compute_ordination(panel_df),
        [(1, "A", *[0.0] * 4), (2, None, *[0.0] * 4)],
        tolerance=0,
    )
