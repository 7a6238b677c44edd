"""Corpus table readers and default settings shared by the built-in queries and the pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brinelab.llm.labels import held_out
from brinelab.sources.tables import read_table

# Weights are assigned cyclically to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

URL_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)


def read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_column`` (as ``label``) from the ``labels`` table, excluding the test set."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out())
        .select("doc_id", F.col(label_column).alias("label"))
    )


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the standard byte-level BPE vocabulary. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
