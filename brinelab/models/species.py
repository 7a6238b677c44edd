"""Classify a sample's species from its DNA features or its otolith photo.

Both models are trained on the most common species among samples collected before a cutoff date. They predict for
later samples of those species (``test``) and for samples without a species (``unlabelled``). Both have a
closed-form fit, so training needs no iterations. ``samples`` must have one row per id.
"""

import math
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brinelab.functions.numeric import weighted_sum
from brinelab.functions.text import base_name
from brinelab.functions.times import timestamp_ntz_literal
from brinelab.operators.cleaning import COLLECTION_TIME_COLUMN
from brinelab.operators.joins import broadcast_if_small, lookup_join
from brinelab.operators.moments import mean_and_scatter
from brinelab.operators.otoliths import SHAPE_TRAITS, extract_shape_traits
from brinelab.operators.statistics import get_top_species
from brinelab.scratch import checkpoint

# Added to the variance of every trait to keep the covariance matrix invertible with very few photos.
_TRAIT_JITTER = 1e-6


def predict_from_counts(
    samples: DataFrame,
    abundance: DataFrame,
    cutoff: date,
    num_classes: int = 10,
    smoothing: float = 0.1,
) -> DataFrame:
    """Predict species, with a ``confidence``, using multinomial naive Bayes on feature presence.

    The model is a table with one row per feature, so the number of features is not limited by memory.
    It assumes that features are independent, so it is somewhat overconfident.
    """
    presence = checkpoint(abundance.select("sample_id", "asv_id"))
    sequenced = samples.join(presence.select("sample_id").distinct(), "sample_id")
    sequenced = broadcast_if_small(
        sequenced.select("sample_id", "species", COLLECTION_TIME_COLUMN)
    )
    class_sizes, labelled = _split_train_test(sequenced, cutoff, num_classes)
    labels = range(len(class_sizes))
    if not labels:
        return _empty_predictions(labelled).withColumn("confidence", F.lit(0.0))

    training = lookup_join(
        presence, labelled.filter("split_name = 'train'"), "sample_id", "inner"
    )
    count_exprs = [F.expr(f"count_if(label = {k}) AS seen_{k}") for k in labels]
    counts = broadcast_if_small(training.groupBy("asv_id").agg(*count_exprs))
    smoothed = [F.col(f"seen_{k}") + smoothing for k in labels]
    totals = counts.agg(*map(F.sum, smoothed)).first()
    log_likelihoods = counts.select(
        "asv_id",
        *[F.log(smoothed[k] / totals[k]).alias(f"evidence_{k}") for k in labels],
    )

    to_predict = lookup_join(
        presence, labelled.filter("split_name != 'train'"), "sample_id", "inner"
    )
    scores = [
        F.zeroifnull(F.sum(f"evidence_{k}")) + math.log(size)
        for k, size in enumerate(class_sizes.values())
    ]
    grouped = lookup_join(to_predict, log_likelihoods, "asv_id").groupBy(
        "sample_id", "split_name", "species"
    )
    sum_exp = F.aggregate(
        "scores",
        F.lit(0.0),
        lambda acc, score: acc + F.exp(score - F.array_max("scores")),
    )
    return grouped.agg(F.array(*scores).alias("scores")).select(
        "sample_id",
        "split_name",
        "species",
        _argmax_class(list(class_sizes)),
        F.round(1 / sum_exp, 6).alias("confidence"),
    )


def predict_from_otoliths(
    samples: DataFrame, images: DataFrame, cutoff: date, num_classes: int = 10
) -> DataFrame:
    """Predict species by linear discriminant analysis of otolith shape and shade, for samples with a readable photo.

    Photos with no detected otolith fall back to the most common species.
    """
    image_refs = samples.select(
        "sample_id",
        "species",
        COLLECTION_TIME_COLUMN,
        base_name("image_ref").alias("file_name"),
    )
    with_traits = lookup_join(
        image_refs.dropna(subset="file_name"),
        extract_shape_traits(images),
        "file_name",
        "inner",
    )
    class_sizes, labelled = _split_train_test(
        checkpoint(with_traits), cutoff, num_classes
    )
    if not class_sizes:
        return _empty_predictions(labelled)

    # Deduplicate so that a photo shared by many samples counts once per species.
    training = (
        labelled.filter("split_name = 'train'")
        .select("file_name", "label", *SHAPE_TRAITS)
        .dropna()
        .distinct()
    )
    scores = _fit_linear_discriminants(training, len(class_sizes))
    return (
        labelled.filter("split_name != 'train'")
        .withColumn("scores", F.array(*scores))
        .select("sample_id", "split_name", "species", _argmax_class(list(class_sizes)))
    )


def _split_train_test(
    samples: DataFrame, cutoff: date, num_classes: int
) -> tuple[dict[str, int], DataFrame]:
    """Return the training size of each class, and the usable samples with their ``label`` and ``split_name``."""
    before_cutoff = F.col(COLLECTION_TIME_COLUMN) < timestamp_ntz_literal(cutoff)
    class_sizes = get_top_species(samples.filter(before_cutoff), num_classes)
    label = (
        F.array_position(
            F.lit(list(class_sizes)).cast("array<string>"), F.col("species")
        )
        - 1
    )
    split = F.when(F.isnull("species"), "unlabelled").when(
        label >= 0, F.when(before_cutoff, "train").otherwise("test")
    )
    return class_sizes, samples.withColumns(
        {"label": label, "split_name": split}
    ).dropna(subset="split_name")


def _empty_predictions(labelled: DataFrame) -> DataFrame:
    return labelled.selectExpr(
        "sample_id", "split_name", "species", "species AS predicted_species"
    ).limit(0)


def _argmax_class(class_names: list[str]) -> Column:
    """Return the class with the highest value in ``scores``. Ties and missing scores go to the most common class."""
    # Round so that floating-point summation order cannot break a tie.
    scores = F.transform("scores", lambda score: F.round(score, 8))
    position = F.coalesce(F.array_position(scores, F.array_max(scores)), F.lit(1))
    return F.element_at(F.lit(class_names), position.cast("int")).alias(
        "predicted_species"
    )


def _fit_linear_discriminants(training: DataFrame, num_classes: int) -> list[Column]:
    """Return one linear score per class, computed from the class means and the pooled within-class scatter."""
    class_stats = (
        training.groupBy("label")
        .agg(F.count("*"), F.array(*map(F.avg, SHAPE_TRAITS)))
        .collect()
    )
    global_mean, scatter = mean_and_scatter(training, SHAPE_TRAITS)
    for _, size, mean in class_stats:
        scatter -= size * np.outer(mean - global_mean, mean - global_mean)
    covariance = scatter / max(
        1, sum(size for _, size, _ in class_stats)
    ) + _TRAIT_JITTER * np.eye(len(global_mean))

    scores = [F.lit(None).cast("double")] * num_classes
    for label, size, mean in class_stats:
        weights = np.linalg.solve(covariance, mean - global_mean)
        scores[label] = weighted_sum(
            SHAPE_TRAITS, weights, math.log(size) - weights @ (mean + global_mean) / 2
        )
    return scores
