"""Predefined queries that each apply one operator, with default settings, to a full table in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brinelab.llm import (
    corpus,
    decontamination,
    licenses,
    mixing,
    quality_classifier,
    quality_rules,
    repeats,
    simhash,
    token_store,
    toxicity,
    url_filter,
)
from brinelab.llm.labels import held_out
from brinelab.operators.distribution import spread
from brinelab.scratch import scratch_path
from brinelab.sources.tables import read_table

# DuckDB SQL equivalent of ``url_verdicts``.
URL_VERDICTS_SQL = """
WITH addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
rules(decision, suffix, prefix) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
           ('allow', 'org', '/fr/')
)
SELECT page_id, host, path, suffix || prefix AS rule, coalesce(decision, 'allow') AS verdict
FROM addresses LEFT JOIN rules ON ends_with('.' || host, '.' || suffix) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(suffix || prefix) DESC) = 1
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: words covered, items matched and their spans."""
    contamination = decontamination.find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality. Its size bucket is the only metadata, to avoid language or source bias."""
    documents = _read_documents(spark, data_dir)
    labels = corpus.read_training_labels(spark, data_dir, "quality")
    model = quality_classifier.fit(
        documents, labels, metadata=["floor(log2(octet_length(text)))"]
    )
    return _select_predictions(
        quality_classifier.with_quality(documents, model), quality_classifier.THRESHOLD
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, and the matching rule. Pages that match no rule are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.apply_url_rules(
        pages, url_filter.create_rule_table(spark, corpus.URL_RULES)
    ).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    documents = _read_documents(spark, data_dir)
    model = toxicity.fit(
        documents, corpus.read_training_labels(spark, data_dir, "toxic")
    )
    return _select_predictions(
        toxicity.with_toxicity(documents, model), toxicity.THRESHOLD
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document."""
    return licenses.scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id", "license", "coverage", "matches"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the passages of 50 or more words that occur earlier in the corpus."""
    cleaned = repeats.remove_repeated_passages(_read_documents(spark, data_dir))
    return cleaned.withColumn("has_repeats", F.col("n_repeated") > 0).withColumnRenamed(
        "clean_text", "text"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash, in hexadecimal, and the smallest id among its near duplicates."""
    groups = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and the peer-group outlier check."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = quality_rules.evaluate_quality(_read_documents(spark, data_dir))
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read back each document's location and checksum."""
    store_path = scratch_path(spark, "tokens")
    token_store.write_token_store(
        read_table(spark, data_dir, "documents"),
        store_path,
        corpus.resolve_tokenizer_path(),
    )
    return token_store.compute_checksums(spark, store_path).drop("copy")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the size of the corpus."""
    documents = _read_documents(spark, data_dir)
    plan = mixing.plan_mix(
        documents, mixing.assign_cyclic_weights(documents, corpus.SOURCE_WEIGHTS)
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)
