"""End-to-end tests of the pipeline stages on a synthetic corpus with known cases. The toxic words are made up."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from brinelab.scratch import stored
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    checksum,
    encode_texts,
    edge_case_rows,
    generate_prose,
    split,
)
from tests.support.builders import make_arrow_table
from tests.support.compare import assert_same_rows, collect_rows

RANDOM = Random(0)
LEAKED_TEXT = generate_prose(RANDOM, 30)
CLEAN_DOCS = {doc_id: generate_prose(RANDOM, 80) for doc_id in range(200)}
TOXIC_DOCS = {
    doc_id: f"{generate_prose(RANDOM, 80)} zork grue" for doc_id in range(200, 240)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[0], 301: CLEAN_DOCS[1].replace(" ", "  ")}
CONTAMINATED_DOCS = {5: f"{LEAKED_TEXT} {CLEAN_DOCS[5]}", 400: LEAKED_TEXT}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    documents = [
        (doc_id, text, "en", f"source{doc_id % 3}")
        for doc_id, text in (
            CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
        ).items()
    ]
    tables = {
        "documents": make_arrow_table(documents, DOCUMENTS_SCHEMA),
        "labels": make_arrow_table(
            [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in range(50, 230)],
            "doc_id bigint, toxic bigint",
        ),
        "benchmark": make_arrow_table(
            [(1, LEAKED_TEXT)], "item_id bigint, text string"
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, folder):
    documents_df = spark.read.parquet(f"{folder}/documents.parquet")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stored(stage(spark, documents_df, folder), name)
        assert result_df.schema == documents_df.schema
        documents_df = result_df
        stage_outputs.append(collect_rows(documents_df.select("doc_id", "text")))
    non_toxic, deduplicated, decontaminated, mixed = stage_outputs

    assert_same_rows(
        non_toxic, (CLEAN_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS).items()
    )
    assert_same_rows(deduplicated, (CLEAN_DOCS | CONTAMINATED_DOCS).items())
    assert_same_rows(decontaminated, CLEAN_DOCS.items())
    assert set(mixed) <= set(CLEAN_DOCS.items()) and max(Counter(mixed).values()) == 2
    assert sum(len(split(text)) for _, text in mixed) == pytest.approx(
        1.5 * 200 * 80, abs=120
    )

    doc_ids, texts = zip(*mixed)
    tokens_df = corpus_pipeline.run(spark, folder).select("doc_id", "ids_crc32")
    assert_same_rows(tokens_df, zip(doc_ids, map(checksum, encode_texts(texts))))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_and_empty_input(
    spark, folder, odd, empty, name, stage
):
    result_df = stage(spark, odd, folder)
    output_ids = [row[0] for row in collect_rows(result_df)]
    input_ids = [row[0] for row in edge_case_rows()]
    assert name == "token_output" or result_df.columns == odd.columns
    if name == "simhash_near_dedup":
        assert Counter(output_ids) == Counter([1, None, 4, 5, 6, -7, 2**62, 8])
    elif name == "source_mixing":
        assert 2**62 in output_ids and Counter(output_ids) <= Counter(input_ids * 2)
    else:
        assert Counter(output_ids) == Counter(input_ids)
    assert stage(spark, empty, folder).isEmpty()
