"""Balanced sampling with the cube method (Deville and Tille, 2004), applied blockwise (Chauvet, 2009).

In the *flight phase*, the inclusion probabilities follow an unbiased random walk in the null space of the balancing
constraints, preserving the totals and each unit's chance of selection. Each step fixes a unit at 0 or 1, until at
most one undecided unit per constraint remains. Blocks run in parallel and their undecided units are pooled at the
next level. A stratum's final block runs the *landing phase*, which drops the constraints one by one in reverse order.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinelab.operators.distribution import task_count
from brinelab.operators.joins import broadcast_if_small, lookup_join
from brinelab.scratch import stored

# Approximate number of units per flight-phase block.
BLOCK_SIZE = 256

_PROBABILITY_TOLERANCE = 1e-9
# Retry a final block, up to the attempt limit, while the relative error of the first amount exceeds the tolerance.
_LANDING_ATTEMPTS = 8
_LANDING_TOLERANCE = 0.005


def draw_balanced_sample(
    units_df: DataFrame, seed: int = 0, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Draw a balanced sample and return the ``stratum`` and ``unit`` of each selected unit.

    Each input row has a ``stratum``, an integer ``unit`` unique within it, a ``probability`` and an array of
    ``amounts`` (the balancing variables). Within a stratum, each amount's sample total equals its expectation, apart
    from the few units rounded in the landing phase. The last of these is rounded to the nearest integer, so the first
    amount is off by at most half a unit's amount. If a large unit remains at landing, the best of several attempts is
    used: that block favours balance over exact probabilities. The result depends only on the rows and the seed, not
    on partitioning.
    """
    units_df = stored(
        units_df.select("stratum", "unit", "probability", "amounts"), "cube-units"
    )
    selected_dfs = [units_df.where("probability >= 1")]
    while not (
        undecided_df := units_df.where("probability > 0 AND probability < 1")
    ).isEmpty():
        units_df = stored(
            _run_flight_level(undecided_df, seed, len(selected_dfs), block_size).where(
                "probability > 0"
            ),
            "cube-units",
        )
        selected_dfs.append(units_df.where("probability >= 1"))
    return reduce(DataFrame.union, selected_dfs).select("stratum", "unit")


def flight(
    probabilities: np.ndarray, amounts: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Run the flight phase until at most one unit per amount is undecided, preserving ``probabilities @ amounts``."""
    probabilities = probabilities.copy()
    amounts = amounts / np.abs(amounts).max(axis=0, initial=_PROBABILITY_TOLERANCE)
    while len(undecided := np.flatnonzero((probabilities > 0) & (probabilities < 1))):
        current = probabilities[undecided]
        direction = _find_null_space_direction(current, amounts[undecided])
        if direction is None:
            break
        with np.errstate(divide="ignore"):
            forward = (
                np.where(direction > 0, 1 - current, current) / np.abs(direction)
            ).min()
            backward = (
                np.where(direction > 0, current, 1 - current) / np.abs(direction)
            ).min()
        updated = current + direction * (
            forward if random.random() * (forward + backward) < backward else -backward
        )
        probabilities[undecided] = np.where(
            np.abs(updated - np.rint(updated)) < _PROBABILITY_TOLERANCE,
            np.rint(updated),
            updated,
        )
    return probabilities


def run_landing_phase(
    probabilities: np.ndarray, amounts: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Resolve the units left undecided by the flight phase to 0 or 1."""
    for n_constraints in range(amounts.shape[1] - 1, 0, -1):
        probabilities = flight(probabilities, amounts[:, :n_constraints], random)
    return np.rint(probabilities)


def _run_flight_level(
    units_df: DataFrame, seed: int, level: int, block_size: int
) -> DataFrame:
    def process_block(block: pd.DataFrame) -> pd.DataFrame:
        return _run_block_flight(seed, level, block)

    block_counts_df = units_df.groupBy("stratum").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    return (
        lookup_join(units_df, broadcast_if_small(block_counts_df), "stratum")
        .withColumn(
            "block", F.pmod(F.xxhash64("unit", F.lit(seed), F.lit(level)), "blocks")
        )
        .repartition(task_count(units_df.sparkSession), "stratum", "block")
        .groupBy("stratum", "block")
        .applyInPandas(process_block, units_df.schema)
    )


def _find_null_space_direction(
    probabilities: np.ndarray, amounts: np.ndarray
) -> np.ndarray | None:
    """Return a null-space direction for the first movable unit, offset by the others with variance weighting."""
    std_devs = np.sqrt(probabilities * (1 - probabilities))
    basis, singular_values, _ = np.linalg.svd(
        amounts * std_devs[:, None], full_matrices=False
    )
    basis = basis[:, singular_values > 1e-12 * singular_values[0]]
    for unit in range(len(probabilities)):
        direction = -basis @ basis[unit]
        direction[unit] += 1
        if direction[unit] > 1e-6:
            return direction * std_devs
    return None


def _run_block_flight(seed: int, level: int, block: pd.DataFrame) -> pd.DataFrame:
    """Run the flight phase on a block, largest units first, so mostly small units remain for the landing phase."""
    amounts = np.stack(block["amounts"])
    order = np.lexsort([block["unit"], -amounts[:, 0]])
    block, amounts = block.iloc[order], amounts[order]
    random = np.random.default_rng(
        [seed % 2**64, level, int(block["unit"].iloc[0]) % 2**64]
    )
    flight_func = _run_final_flight if block["blocks"].iloc[0] == 1 else flight
    probabilities = flight_func(block["probability"].to_numpy(), amounts, random)
    return block.assign(probability=probabilities).drop(columns=["blocks", "block"])


def _run_final_flight(
    probabilities: np.ndarray, amounts: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    samples_by_error = {}
    expected_total = probabilities @ amounts[:, 0]
    for _ in range(_LANDING_ATTEMPTS):
        sample = run_landing_phase(
            flight(probabilities, amounts, random), amounts, random
        )
        samples_by_error.setdefault(
            abs(sample @ amounts[:, 0] - expected_total), sample
        )
        if min(samples_by_error) <= _LANDING_TOLERANCE * expected_total:
            break
    return samples_by_error[min(samples_by_error)]
