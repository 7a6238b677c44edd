"""Write documents as token ids with a key index, and read them back. See ``token_files`` for the file format."""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brinelab.llm import tokenization
from brinelab.llm.frames import flag_group_starts, setting
from brinelab.llm.token_files import LOCATION_FIELDS, TokenStore
from brinelab.operators.distribution import task_count
from brinelab.operators.joins import broadcast_if_small
from brinelab.operators.ranking import with_row_number
from brinelab.scratch import stored
from brinelab.sources import filesystem

# Target number of keys per index partition. A single task builds each partition's perfect hash function.
KEYS_PER_INDEX_PART = 250_000
# A task rolls over to a new shard after about this many tokens.
SHARD_TOKENS = 2**28

_SHARDS_PER_TASK = 10_000
# Tokenizing a text batch takes about 20x its size in memory.
_TEXT_BATCH_BYTES = 6 * 2**20
_TOKENS_PER_READ = 2**20


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenStore:
    """Tokenize each ``text``, append ``end_id``, and write the ids to a new ``folder`` in ascending ``doc_id`` order.

    A null text produces only ``end_id``, and a null ``doc_id`` sorts first. Rows that share a ``doc_id`` are all
    stored, ordered by text hash and distinguished by a 1-based ``copy`` number. Other columns are ignored. The texts
    are shuffled once; later stages shuffle only a small amount of metadata per document.
    """
    spark = documents.sparkSession
    if filesystem.exists(spark, folder):
        raise FileExistsError(folder)
    folder = filesystem.absolute(spark, folder)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    shard_store = TokenStore(
        folder, tokenization.id_type(tokenizer_json, end_id), index_parts=0
    )
    tokenizer = spark.sparkContext.broadcast({"definition": tokenizer_json})
    write_shards = partial(_write_shards, shard_store, tokenizer, end_id, shard_tokens)
    schema = f"{_doc_id_ddl(documents)}, shard bigint, offset bigint, n_tokens bigint"
    with setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", _TEXT_BATCH_BYTES
    ):
        locations = stored(
            _sort_by_doc_id(documents).mapInArrow(write_shards, schema), "token-places"
        )

    store = TokenStore(
        folder,
        shard_store.id_type,
        max(task_count(spark), math.ceil(locations.count() / KEYS_PER_INDEX_PART)),
    )
    entries = with_row_number(
        _with_global_offsets(locations), ["start"], "copy", groups=["doc_id"]
    )
    entries.select("doc_id", "copy").write.parquet(f"{folder}/keys")
    _write_index(store, entries)
    store.finish()
    return store


def read_stored_keys(spark: SparkSession, store: TokenStore) -> DataFrame:
    """Read the ``doc_id`` and ``copy`` of every document. The index itself cannot enumerate its keys."""
    return spark.read.parquet(f"{store.folder}/keys")


def fetch_documents(store: TokenStore, keys: DataFrame) -> DataFrame:
    """Look up ``keys`` (``doc_id``, ``copy``) in the index and read their documents.

    Returns one row per distinct key found, with ``start``, the document's global token offset; ``n_tokens``; and
    ``ids``, the token ids serialized as little-endian unsigned 32-bit integers.
    """
    key_schema = f"{_doc_id_ddl(keys)}, copy bigint"
    return (
        _with_index_key(
            store, keys.select("doc_id", F.col("copy").cast("bigint")).distinct()
        )
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(
            partial(_probe_index, store),
            ", ".join([key_schema, *[f"{name} bigint" for name in LOCATION_FIELDS]]),
        )
        .withColumn("stretch", F.floor(F.col("offset") / _TOKENS_PER_READ))
        .repartition(task_count(keys.sparkSession), "shard", "stretch")
        .sortWithinPartitions("shard", "offset")
        .mapInArrow(
            partial(_read, store),
            f"{key_schema}, start bigint, n_tokens bigint, ids binary",
        )
    )


def compute_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents via the index and return ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``copy``."""
    store = TokenStore.open(filesystem.absolute(spark, folder))
    documents = fetch_documents(store, read_stored_keys(spark, store))
    return documents.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "copy"
    )


def _doc_id_ddl(df: DataFrame) -> str:
    return f"doc_id {df.schema['doc_id'].dataType.simpleString()}"


def _sort_by_doc_id(documents: DataFrame) -> DataFrame:
    """Sort by ``doc_id`` and text hash. The input partition id breaks ties to spread identical rows across tasks."""
    texts = documents.select(
        "doc_id",
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).cast("binary").alias("text"),
    )
    return (
        texts.withColumns(
            {"digest": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange("doc_id", "digest", "origin")
        .sortWithinPartitions("doc_id", "digest")
        .select("doc_id", "text")
    )


def _with_global_offsets(locations: DataFrame) -> DataFrame:
    """Add the global token offset as ``start``. The unpartitioned window processes only one row per shard."""
    shard_sizes = locations.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_offsets = shard_sizes.select(
        "shard",
        (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("base"),
    )
    return (
        locations.join(broadcast_if_small(shard_offsets), "shard")
        .withColumn("start", F.expr("base + offset"))
        .drop("base")
    )


def _with_index_key(store: TokenStore, df: DataFrame) -> DataFrame:
    key = F.concat_ws(
        ":", F.col("copy").cast("string"), F.col("doc_id").cast("string")
    ).cast("binary")
    return df.withColumns({"key": key, "part": F.crc32(key) % store.index_parts})


def _write_index(store: TokenStore, entries: DataFrame) -> None:
    """Write all index partitions, including empty ones, so that a missing file is always an error."""

    def write_partition(table: pa.Table) -> pa.Table:
        store.write_index(table["part"][0].as_py(), table.drop_null())
        return table.select(["part"]).slice(0, 1)

    all_partitions = entries.sparkSession.range(store.index_parts).toDF("part")
    index_df = (
        _with_index_key(store, entries)
        .select("part", "key", *LOCATION_FIELDS)
        .unionByName(all_partitions, True)
    )
    index_df.groupBy("part").applyInArrow(write_partition, "part bigint").write.format(
        "noop"
    ).mode("append").save()


def _write_shards(
    store: TokenStore,
    tokenizer: Broadcast,
    end_id: int,
    shard_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves it and its word cache.
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = tokenization.Encoder(
            tokenizer.value["definition"], store.id_type
        )
    first_shard = TaskContext.get().partitionId() * _SHARDS_PER_TASK
    encoded = _encode_documents(tokenizer.value["encoder"], end_id, batches)
    for shard_index, documents in groupby(
        encoded, lambda document: document[0] // shard_tokens
    ):
        if shard_index >= _SHARDS_PER_TASK:
            raise ValueError(
                "Too many shards in one task; raise shard_tokens or spark.sql.shuffle.partitions"
            )
        doc_ids, sizes = [], []
        with store.shard_writer(first_shard + shard_index) as file:
            for _, doc_id, token_ids in documents:
                file.write(token_ids.tobytes())
                doc_ids.append(doc_id.as_py())
                sizes.append(len(token_ids))
        locations = {
            "shard": [first_shard + shard_index] * len(sizes),
            "offset": np.cumsum(sizes) - sizes,
            "n_tokens": sizes,
        }
        yield pa.record_batch({"doc_id": pa.array(doc_ids, doc_id.type)} | locations)


def _encode_documents(
    encoder: tokenization.Encoder, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int, pa.Scalar, np.ndarray]]:
    """Yield each document's token offset within this task, its ``doc_id`` and its token ids."""
    offset = 0
    end_token = np.array([end_id], encoder.dtype)
    for batch in batches:
        for doc_id, token_ids in zip(
            batch["doc_id"], encoder.encode(batch["text"].to_pylist())
        ):
            yield offset, doc_id, np.concatenate([token_ids, end_token])
            offset += len(token_ids) + 1
        pa.default_memory_pool().release_unused()


def _probe_index(
    store: TokenStore, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in _split_by_key(batch, batch["part"].to_numpy()):
            found, slots = store.probe(rows["part"][0].as_py(), rows["key"].to_pylist())
            key_columns = {name: rows[name] for name in ("doc_id", "copy")}
            yield pa.record_batch(
                key_columns | {name: slots[name] for name in LOCATION_FIELDS}
            ).filter(found)


def _read(
    store: TokenStore, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read token ids, coalescing reads for documents that start in the same shard range (``stretch``)."""
    for batch in batches:
        for rows in _split_by_key(
            batch, batch["shard"].to_numpy(), batch["stretch"].to_numpy()
        ):
            base_offset = rows["offset"][0].as_py()
            starts = rows["offset"].to_numpy() - base_offset
            ends = starts + rows["n_tokens"].to_numpy()
            token_ids = store.read_ids(
                rows["shard"][0].as_py(), base_offset, ends[-1]
            ).astype("<u4")
            payloads = pa.array(
                [token_ids[start:end].tobytes() for start, end in zip(starts, ends)],
                pa.binary(),
            )
            yield rows.select(["doc_id", "copy", "start", "n_tokens"]).append_column(
                "ids", payloads
            )


def _split_by_key(batch: pa.RecordBatch, *keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of consecutive rows with equal keys."""
    boundaries = [*np.flatnonzero(flag_group_starts(*keys)).tolist(), len(batch)]
    return (batch.slice(start, end - start) for start, end in pairwise(boundaries))
