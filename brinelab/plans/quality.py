"""Cleaning, validation diagnostics and cross-source audits."""

from pyspark.sql import DataFrame, SparkSession

from brinelab.operators import matrix, quality, taxonomy, validation
from brinelab.operators.quality import Gate
from brinelab.plans.collection import Collection


def clean_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw samples to typed columns, replacing missing-value markers and unparseable values with null."""
    return Collection(spark, data_dir).cleaned_samples()


def load_count_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide string matrix into positive counts, each with its taxon from the taxonomy row."""
    return matrix.to_long_counts(Collection(spark, data_dir)["asv_matrix"])


def validation_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sample rows with each validation error or warning."""
    data = Collection(spark, data_dir)
    return validation.reason_counts(
        validation.validate(data.cleaned_samples(), data["image_files"])
    )


def acceptance_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the samples against the default quality gate and two stricter ones, with the resulting load status."""
    gates = {
        "default": Gate(enforced=True),
        "strict_warn": Gate(0.99),
        "strict_enforced": Gate(0.99, enforced=True),
    }
    validated_df = validation.validate(
        Collection(spark, data_dir).cleaned_samples(), flag_duplicates=False
    )
    return quality.evaluate_gates(validation.row_counts(validated_df), gates)


def duplicate_sample_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sample IDs and count the distinct versions of each."""
    return validation.find_duplicate_ids(Collection(spark, data_dir).cleaned_samples())


def sample_id_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matched and unmatched sample IDs between the valid samples and each count source."""
    data = Collection(spark, data_dir)
    sources = {
        "asv_matrix": matrix.drop_taxonomy_row(data["asv_matrix"]),
        "asv_counts": data["asv_counts"],
    }
    return quality.id_overlap(data.valid_samples(), sources)


def image_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify images as missing, unreferenced, linked to one sample or shared by several."""
    data = Collection(spark, data_dir)
    return quality.image_audit(data.valid_samples(), data["image_files"])


def fuzzy_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest taxonomic backbone name, within edit distance 2, for each unmatched species."""
    data = Collection(spark, data_dir)
    return taxonomy.suggest_names(data.valid_samples(), data["name_backbone"])


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for the unified table: sizes, coverage, species and value ranges."""
    return quality.summary(Collection(spark, data_dir).unified_rows())


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the unified table is non-empty and has sufficient image, count and coordinate coverage."""
    return quality.build_scorecard(Collection(spark, data_dir).unified_rows())
