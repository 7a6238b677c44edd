"""From raw documents to token ids for training: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the Spark session, the previous stage's output, and the corpus directory containing the labels and
the benchmark. Every stage except the last preserves its input columns. Null text is treated as an empty string, and
empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from brinelab.llm import corpus, decontamination, mixing, simhash, token_store, toxicity
from brinelab.operators.distribution import spread
from brinelab.scratch import scratch_path, stored
from brinelab.session import build_session
from brinelab.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled rows. Identical texts get the same prediction."""
    training_docs = read_table(spark, data_dir, "documents")
    return toxicity.drop_toxic(
        spread(docs),
        toxicity.fit(
            training_docs, corpus.read_training_labels(spark, data_dir, "toxic")
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate identical texts, near-duplicates and repeated rows, keeping one row with the lowest ID per group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents with no other content. Uncontaminated rows are unchanged."""
    return decontamination.decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times to match the target source weights. Upsampled rows keep their ID."""
    return mixing.mix_documents(
        docs, mixing.assign_cyclic_weights(docs, corpus.SOURCE_WEIGHTS)
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows to a token store in a new ``folder``, then read back each row's location and checksum."""
    folder = folder or scratch_path(spark, "tokens")
    token_store.write_token_store(docs, folder, corpus.resolve_tokenizer_path())
    return token_store.compute_checksums(spark, folder)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialised as Parquet under ``spark.checkpoint.dir``. The token store is also written
    there unless ``output_dir`` is given.
    """
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        options = {"folder": output_dir} if stage is write_tokens else {}
        docs = stored(stage(spark, docs, data_dir, **options), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the output document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the token store"
    )
    args = parser.parse_args()
    result = run(build_session("corpus-pipeline"), args.data, args.output)
    result.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
