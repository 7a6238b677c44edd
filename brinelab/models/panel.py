"""Models over the wide feature panel: PCA ordination and depth regression on its counts."""

from datetime import date

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinelab.functions.numeric import weighted_sum
from brinelab.functions.text import quoted
from brinelab.functions.times import timestamp_ntz_literal
from brinelab.operators.cleaning import COLLECTION_TIME_COLUMN
from brinelab.operators.matrix import feature_columns
from brinelab.operators.moments import mean_and_scatter
from brinelab.operators.projection import with_columns_from_array
from brinelab.operators.ranking import first_per_group
from brinelab.scratch import checkpoint


def compute_ordination(counts: DataFrame, num_components: int = 2) -> DataFrame:
    """Project each wide count row with any reads onto the principal components of the Hellinger profiles.

    Returns ``pc1``, ``pc2``, ... and each component's explained variance ratio. Each component's sign is chosen so
    that its largest-magnitude loading is positive.
    """
    features = feature_columns(counts)
    profiles = checkpoint(_with_hellinger_profiles(counts).drop("reads")).filter(
        "total > 0"
    )
    profiles = with_columns_from_array(profiles, features, F.col("profile"))
    mean, scatter = mean_and_scatter(profiles, features)

    variance_ratios = np.zeros(num_components)
    components = np.zeros((num_components, len(features)))
    if scatter.any():
        eigenvalues, eigenvectors = np.linalg.eigh(scatter)
        for axis, (value, vector) in enumerate(
            zip(eigenvalues[::-1][:num_components], eigenvectors.T[::-1])
        ):
            variance_ratios[axis] = max(value, 0) / np.trace(scatter)
            components[axis] = vector * np.sign(
                vector[np.abs(vector).round(12).argmax()]
            )
    return profiles.select(
        "row_no",
        "sample_id",
        *[
            weighted_sum(features, loadings, -loadings @ mean).alias(f"pc{i}")
            for i, loadings in enumerate(components, 1)
        ],
        *[
            F.lit(float(ratio)).alias(f"pc{i}_share")
            for i, ratio in enumerate(variance_ratios, 1)
        ],
    )


def estimate_depths(
    samples: DataFrame, counts: DataFrame, cutoff: date, reg_param: float = 0.01
) -> DataFrame:
    """Predict depths by ridge regression of ``ln(1 + depth)`` on each id's first wide count row.

    ``samples`` must have one row per id. Samples collected before ``cutoff`` with a known depth are the training
    set; the rest are returned as ``missing`` or ``test``. Predictions are clipped to the training depth range.
    """
    profiles = _with_hellinger_profiles(
        first_per_group(counts, ["sample_id"], ["row_no"])
    )
    inputs = profiles.select(
        "sample_id",
        F.concat("profile", F.transform("reads", F.log1p)).alias("features"),
    )
    split = (
        F.when(F.isnull("depth_m"), "missing")
        .when(F.col(COLLECTION_TIME_COLUMN) < timestamp_ntz_literal(cutoff), "train")
        .otherwise("test")
    )
    targets = samples.select(
        "sample_id",
        split.alias("split_name"),
        "depth_m",
        F.log1p("depth_m").alias("label"),
    )
    examples = checkpoint(targets.join(inputs, "sample_id")).withColumn(
        "features", array_to_vector("features")
    )
    training = examples.filter("split_name = 'train'")
    to_predict = examples.filter("split_name != 'train'")

    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    estimate = F.lit(min_label).cast("double")
    if min_label != max_label:
        to_predict = (
            LinearRegression(solver="normal", regParam=reg_param)
            .fit(training)
            .transform(to_predict)
        )
        estimate = F.least(F.greatest("prediction", F.lit(min_label)), F.lit(max_label))
    return to_predict.select(
        "sample_id",
        "split_name",
        "depth_m",
        F.round(F.expm1(estimate), 2).alias("predicted_depth_m"),
    )


def _with_hellinger_profiles(counts: DataFrame) -> DataFrame:
    """Return each row's ``reads`` (clipped at 0), their ``total`` and the Hellinger-transformed ``profile``."""
    columns_sql = ", ".join(map(quoted, feature_columns(counts)))
    return (
        counts.selectExpr(
            "row_no",
            "sample_id",
            f"transform(array({columns_sql}), n -> greatest(n, 0D)) AS reads",
        )
        .selectExpr("*", "aggregate(reads, 0D, (so_far, n) -> so_far + n) AS total")
        .selectExpr(
            "*", "transform(reads, n -> IF(total > 0, sqrt(n / total), 0D)) AS profile"
        )
    )
