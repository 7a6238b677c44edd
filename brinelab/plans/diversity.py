"""Queries for the diversity, composition and similarity of sequenced samples, and for feature co-occurrence."""

from pyspark.sql import DataFrame, SparkSession

from brinelab.operators import (
    abundance,
    cooccurrence,
    differential,
    ecology,
    similarity,
    sketches,
    statistics,
)
from brinelab.plans.collection import Collection
from brinelab.scratch import stored


def sample_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Shannon and Simpson diversity, richness and total reads for each sequenced sample."""
    return Collection(spark, data_dir).diversity()


def diversity_vs_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid sample's depth with its diversity computed from the wide count matrix."""
    data = Collection(spark, data_dir)
    return ecology.diversity_by_depth(
        data.valid_samples(), abundance.diversity(data.panel_abundances())
    )


def diversity_depth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of Shannon diversity on depth for each species with at least 10 samples."""
    data = Collection(spark, data_dir)
    return ecology.depth_trends(data.first_samples(), data.diversity())


def diversity_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-bin histograms of Shannon and Simpson diversity."""
    indices = (
        Collection(spark, data_dir)
        .diversity()
        .select("shannon_diversity", "simpson_diversity")
    )
    metrics = ["shannon", "simpson"]
    return statistics.histograms(
        indices.toDF(*metrics), metrics, bins=20, resolution=abundance.INDEX_RESOLUTION
    )


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's 15 most abundant features with their relative abundance."""
    return abundance.top_features(Collection(spark, data_dir).abundances())


def panel_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most abundant features in the wide count matrix for each ID that has a valid sample."""
    data = Collection(spark, data_dir)
    valid_ids = data.valid_samples().select("sample_id").distinct()
    return abundance.top_features(
        data.panel_abundances().join(valid_ids, "sample_id", "left_semi")
    )


def top_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's diversity and min and max counts over its 15 most abundant features only."""
    return abundance.top_feature_profile(Collection(spark, data_dir).abundances())


def taxon_abundance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each sample's abundances by phylum."""
    data = Collection(spark, data_dir)
    return abundance.taxon_abundance(data.abundances(), data["asv_taxonomy"])


def feature_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevalence and abundance of each feature."""
    return abundance.feature_prevalence(Collection(spark, data_dir).abundances())


def feature_accumulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative number of distinct features observed for each species, by month."""
    data = Collection(spark, data_dir)
    return ecology.accumulation_curves(data.first_samples(), data["asv_counts"])


def approx_feature_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly feature and sample sketches, then estimate distinct counts by month, by year and overall."""
    summaries = sketches.monthly_summaries(Collection(spark, data_dir)["asv_counts"])
    return sketches.estimate_by_period(stored(summaries, "monthly-summaries"))


def rarefied_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected number of features in 1,000 reads of each sample."""
    return abundance.rarefied_richness(Collection(spark, data_dir).abundances())


def rarefy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random subsample of 1,000 reads from each sample that has at least that many."""
    return abundance.rarefy(Collection(spark, data_dir).abundances())


def species_indicator_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five indicator features for each species."""
    data = Collection(spark, data_dir)
    return ecology.indicator_features(data.first_samples(), data.abundances())


def unusual_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each sample's distance from its species' composition, flagging outliers as possible mix-ups."""
    data = Collection(spark, data_dir)
    return ecology.unusual_samples(data.first_samples(), data.abundances())


def bray_curtis_within_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise Bray-Curtis dissimilarity between samples within each sequencing run."""
    return similarity.bray_curtis_within_runs(Collection(spark, data_dir)["asv_counts"])


def resequencing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each control or resequenced sample in each run relative to the other runs."""
    return similarity.resequencing_drift(Collection(spark, data_dir)["asv_counts"])


def similar_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sample pairs with near-duplicate feature sets, which may indicate replicates or sample mix-ups."""
    return similarity.similar_samples(Collection(spark, data_dir)["asv_counts"])


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feature pairs whose relative abundances are correlated across samples."""
    return cooccurrence.feature_correlations(
        Collection(spark, data_dir).abundances(packed=True)
    )


def feature_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group co-occurring features into modules."""
    return cooccurrence.feature_modules(
        Collection(spark, data_dir).abundances(packed=True)
    )


def subtract_run_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract each sequencing run's blank-control background, then store and return the corrected counts."""
    return stored(
        abundance.subtract_blank_background(Collection(spark, data_dir)["asv_counts"]),
        "corrected-counts",
    )


def differential_abundance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each feature for differential abundance between deep and shallow samples, with its false discovery rate."""
    data = Collection(spark, data_dir)
    return differential.compare_abundance_by_depth(
        data.first_samples(), data.abundances()
    )
