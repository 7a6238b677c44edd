"""Habitat suitability for the common species, modelled from the environment at their sampling locations.

Samples only cover locations a ship visited, so each species is modelled against all other samples rather than
against unsampled water. This corrects for uneven sampling effort (the target-group background of Phillips et
al., 2009). The model is a multinomial logistic regression with a bell-shaped response to each variable.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinelab.models.vectors import sparse_vector
from brinelab.operators.grid import (
    CELL_KEYS,
    CELLS_PER_DEGREE,
    grid_cell_columns,
    mask_missing_values,
)
from brinelab.operators.joins import broadcast_if_small, lookup_join
from brinelab.operators.ranking import with_row_number
from brinelab.operators.statistics import get_top_species
from brinelab.scratch import checkpoint


def predict_habitat_suitability(
    samples: DataFrame, grid: DataFrame, num_species: int = 10, reg_param: float = 0.01
) -> DataFrame:
    """Score every grid cell for each of the species most often sampled inside the grid.

    ``expected_share`` is the predicted probability that a sample from the cell is of the species. ``suitability``
    rescales it to the range 0 to 1, where 0.5 is the species' overall share. Cells with no values are treated as
    land and score 0. ``samples`` counts the species' observed samples in the cell.
    """
    cells = checkpoint(_build_climate_features(grid))
    sea_cells = cells.filter("is_sea").select(*CELL_KEYS)
    occurrences = samples.dropna(subset="species").withColumns(
        grid_cell_columns("latitude", "longitude")
    )
    occurrences = checkpoint(
        lookup_join(
            occurrences.select("species", *CELL_KEYS), sea_cells, CELL_KEYS, "left_semi"
        )
    )
    top_species = get_top_species(occurrences, num_species)
    num_samples = occurrences.count()
    species_names = F.lit(list(top_species)).cast("array<string>")
    priors = F.lit([count / num_samples for count in top_species.values()]).cast(
        "array<double>"
    )

    # Group all remaining species into one extra class, indexed after the top species.
    label = F.pmod(
        F.array_position(species_names, F.col("species")) - 1,
        F.lit(len(top_species) + 1),
    ).cast("int")
    sample_counts = occurrences.groupBy(*CELL_KEYS, label.alias("label")).agg(
        F.count("*").alias("samples")
    )
    if top_species and max(top_species.values()) < num_samples:
        regression = LogisticRegression(
            family="multinomial", weightCol="samples", regParam=reg_param, tol=1e-4
        )
        cells = regression.fit(sample_counts.join(cells, CELL_KEYS)).transform(cells)
        shares = F.slice(vector_to_array("probability"), 1, len(top_species))
    else:
        shares = priors

    share = F.when(F.col("is_sea"), F.col("share")).otherwise(0.0)
    return (
        cells.select(*CELL_KEYS, "is_sea", F.posexplode(shares).alias("label", "share"))
        .join(sample_counts, [*CELL_KEYS, "label"], "left")
        .select(
            F.get(species_names, "label").alias("species"),
            *[
                ((F.col(index) + 0.5) / CELLS_PER_DEGREE).alias(name)
                for index, name in zip(CELL_KEYS, ("lat", "lon"))
            ],
            F.round(share, 5).alias("expected_share"),
            F.round(share / (share + F.get(priors, "label")), 5).alias("suitability"),
            F.zeroifnull("samples").alias("samples"),
        )
    )


def _build_climate_features(grid: DataFrame) -> DataFrame:
    """Build each cell's ``features``: every variable's standardised mean and variability, and their squares."""
    cell_stats = checkpoint(
        mask_missing_values(grid)
        .withColumns(grid_cell_columns("lat", "lon"))
        .groupBy(*CELL_KEYS, "var_name")
        .agg(
            F.avg("cell_value").alias("mean"),
            F.stddev_pop("cell_value").alias("variability"),
        )
    )
    stat_cols = ("mean", "variability")
    scaling_stats = cell_stats.groupBy("var_name").agg(
        *[
            F.expr(
                f"struct(avg({name}) AS centre, stddev_pop({name}) AS spread) AS usual_{name}"
            )
            for name in stat_cols
        ]
    )
    scaling_stats = broadcast_if_small(
        with_row_number(scaling_stats, ["var_name"], "variable_no")
    )
    standardised = [
        F.expr(f"zeroifnull(try_divide({n} - usual_{n}.centre, usual_{n}.spread))")
        for n in stat_cols
    ]
    terms = [*standardised, *[value * value for value in standardised]]
    entry = F.expr(
        f"struct(int((variable_no - 1) * {len(terms)} + term_no) AS dimension, weight)"
    )
    return (
        lookup_join(cell_stats, scaling_stats, "var_name")
        .select("*", F.posexplode(F.array(*terms)).alias("term_no", "weight"))
        .groupBy(*CELL_KEYS)
        .agg(
            (F.count("mean") > 0).alias("is_sea"),
            F.sort_array(F.collect_list(entry)).alias("entries"),
        )
        .select(
            *CELL_KEYS,
            "is_sea",
            sparse_vector(len(terms) * scaling_stats.count(), "entries").alias(
                "features"
            ),
        )
    )
