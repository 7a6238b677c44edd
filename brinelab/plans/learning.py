"""Clustering, ordination and prediction. Predictors are trained on samples collected before the cutoff."""

from pyspark.sql import DataFrame, SparkSession

from brinelab.models import communities, habitat, panel, species
from brinelab.plans.collection import CUTOFF, Collection


def community_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all sequenced samples into six community types by feature composition."""
    return communities.cluster_communities(
        Collection(spark, data_dir).abundances(packed=True)
    )


def community_ordination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each matrix row onto the two principal axes of community variation."""
    return panel.compute_ordination(Collection(spark, data_dir).panel())


def species_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict species from DNA features for held-out and unlabelled samples."""
    data = Collection(spark, data_dir)
    return species.predict_from_counts(data.first_samples(), data.abundances(), CUTOFF)


def species_from_otoliths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict species from otolith images for held-out and unlabelled samples."""
    data = Collection(spark, data_dir)
    return species.predict_from_otoliths(
        data.first_samples(), data["image_files"], CUTOFF
    )


def impute_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate depth from the feature panel for held-out samples and those with a missing depth."""
    data = Collection(spark, data_dir)
    return panel.estimate_depths(data.first_samples(), data.panel(), CUTOFF)


def species_habitat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict habitat suitability per grid cell for the ten most common species, training on all samples."""
    data = Collection(spark, data_dir)
    return habitat.predict_habitat_suitability(data.first_samples(), data["env_grid"])
