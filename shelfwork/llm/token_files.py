"""Binary files of token IDs, ranked by corpus frequency so that the most common tokens take one byte.

A token folder contains:

- `shards/`: files whose names sort in document order. Each file is a sequence of blocks.
- `ranking.bin`: the token ID for each rank, as little-endian uint32. It is written last and is the success marker.

Each block is self-contained and little-endian:

    header    magic, row count, null ID count, token count, data size in bytes, global token offset (see `HEADER`)
    ids       one int64 per row; null IDs come first and are stored as 0
    counts    one uint32 per row
    control   one byte per four tokens, followed by their data bytes (see `stream_vbyte`)
    a line feed

Blocks are written by Spark's text writer, which copies bytes unchanged and terminates each record with that line
feed. This works on any file system that Spark supports, and task retries leave no partial files.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.llm import stream_vbyte
from shelfwork.llm.byte_bpe import ByteBpe
from shelfwork.llm.strings import Strings, lengths_to_offsets
from shelfwork.llm.tasks import (
    Columns,
    map_batches,
    iter_text_chunks,
    with_computed_text_columns,
)
from shelfwork.sources.files import Folder
from shelfwork.sources.scratch import new_scratch_path, scratch_scope

MAGIC = b"TOKRANK1"
HEADER = struct.Struct("<8sIIQQQ")
SHARDS_DIR = "shards"
RANKING_FILE = "ranking.bin"
# Shards with more blocks roll over to a new file, so that a reader holds about 16 million tokens at a time.
BLOCKS_PER_FILE = 32
# At this limit, shards grow in size instead of number. Only their ID boundaries and sizes are collected.
MAX_SHARDS = 1 << 16


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    id_column: str = "doc_id",
    text: str = "text",
    tokens_per_shard: int = 1 << 23,
) -> None:
    """Tokenize each full text, append `end_id`, and write the token IDs to a new `folder` by ascending document ID.

    Texts are encoded once. Token IDs are counted over the whole corpus and shuffled once into shards of about
    `tokens_per_shard` tokens. Frequency ties are broken by token ID.

    Null text is treated as empty and produces only `end_id`. Rows with a null ID sort first. Rows with duplicate IDs
    are all written, ordered deterministically by their tokens. Empty input produces a folder with no rows, and other
    columns are ignored. Raises an error if the folder already contains shards.
    """
    spark = docs.sparkSession
    tokenizer = ByteBpe(tokenizer_path)
    if not 0 <= end_id < tokenizer.vocabulary_size:
        raise ValueError(f"The tokenizer has no id {end_id}.")
    with scratch_scope(spark):
        texts = docs.select(
            F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text")
        )
        encoded = _encode(texts, tokenizer, end_id)
        counts = _token_counts(encoded, tokenizer.id_type, tokenizer.vocabulary_size)
        ranking = np.argsort(-counts, kind="stable").astype("<u4")
        n_shards = min(int(counts.sum()) // tokens_per_shard + 1, MAX_SHARDS)
        blocks = _blocks(
            encoded.withColumn("shard", _range_shard_column(encoded, n_shards)),
            n_shards,
            ranking,
            tokenizer.id_type,
        )
        writer = blocks.select(F.col("block").cast("string")).write.option(
            "maxRecordsPerFile", BLOCKS_PER_FILE
        )
        writer.text(f"{folder}/{SHARDS_DIR}", compression="none", lineSep="\n")
    Folder(spark, folder).create_bytes(RANKING_FILE, ranking.tobytes())


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder as one row per document, using only its files and without a shuffle.

    Returns `doc_id`, `start` (the global token offset), `n_tokens`, and `ids` as little-endian uint32.
    Raises an error if the folder is incomplete or a block is corrupt.
    """
    ranking = np.frombuffer(Folder(spark, folder).read_bytes(RANKING_FILE), "<u4")

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for content in batch["content"]:
                reader = pa.BufferReader(content.as_buffer())
                while reader.tell() < reader.size():
                    yield _read_block(reader, ranking)

    files = (
        spark.read.format("binaryFile").load(f"{folder}/{SHARDS_DIR}").select("content")
    )
    return map_batches(
        files, "doc_id long, start long, n_tokens long, ids binary", decode_files
    )


def _encode(texts: DataFrame, tokenizer: ByteBpe, end_id: int) -> DataFrame:
    """Tokenize the texts into a scratch table of `doc_id`, `n_tokens` and packed `ids`."""
    spark = texts.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)

    def encode_chunk(chunk: Strings) -> Columns:
        packed = tokenizer_bc.value.encode(chunk)
        id_type = tokenizer_bc.value.id_type
        ids = np.insert(
            packed.data.view(id_type), packed.offsets[1:] // id_type.itemsize, end_id
        )
        counts = packed.lengths // id_type.itemsize + 1
        return (
            counts,
            Strings(
                ids.view(np.uint8), lengths_to_offsets(counts) * id_type.itemsize
            ).as_binary(),
        )

    encoded = with_computed_text_columns(
        texts, "text", "n_tokens long, ids binary", encode_chunk
    ).drop("text")
    path = new_scratch_path(spark, "token_ids")
    encoded.write.options(
        compression="zstd", **{"parquet.block.size": 8 << 20}
    ).parquet(path)
    return spark.read.schema(encoded.schema).parquet(path)


def _token_counts(
    encoded: DataFrame, id_type: np.dtype, vocabulary_size: int
) -> np.ndarray:
    """Count occurrences of each token ID. Each task's output and the collected result have at most one row per ID."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            for _, packed in iter_text_chunks(batch["ids"]):
                counts += np.bincount(
                    packed.data.view(id_type), minlength=vocabulary_size
                )
        yield np.flatnonzero(counts), counts[counts > 0]

    totals = np.zeros(vocabulary_size, np.int64)
    partial_counts = map_batches(
        encoded.select("ids"), "id long, n long", count_partition
    )
    for token_id, total in partial_counts.groupBy("id").sum("n").collect():
        totals[token_id] = total
    return totals


def _range_shard_column(encoded: DataFrame, n_shards: int) -> Column:
    """Return a shard ID in [0, `n_shards`) that range-partitions `doc_id` into roughly equal row counts."""
    fractions = ", ".join(f"{(i + 1) / n_shards}D" for i in range(n_shards))
    quantiles = F.expr(
        f"percentile_approx(doc_id, array({fractions}), {10_000 + 4 * n_shards})"
    )
    bounds = np.array((encoded.agg(quantiles).first()[0] or [])[:-1], np.int64)

    def assign_shard(doc_ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                bounds, doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy()
            ),
            pa.int32(),
        )

    return F.arrow_udf(assign_shard, "int")("doc_id")


def _blocks(
    encoded: DataFrame, n_shards: int, ranking: np.ndarray, id_type: np.dtype
) -> DataFrame:
    """Serialize each shard into ordered blocks, in the partition whose ID matches the shard ID."""
    shard_sizes = np.zeros(n_shards, np.int64)
    for shard, size in encoded.groupBy("shard").sum("n_tokens").collect():
        shard_sizes[shard] = size
    shard_starts = lengths_to_offsets(shard_sizes)
    rank_by_id = np.argsort(ranking).astype(np.uint32)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokens_written = 0
        for batch in batches:
            for rows, packed in iter_text_chunks(batch["ids"]):
                ranks = rank_by_id.take(packed.data.view(id_type))
                start = shard_starts[batch["shard"][0].as_py()] + tokens_written
                yield (
                    [
                        _block(
                            batch["doc_id"][rows],
                            packed.lengths // id_type.itemsize,
                            ranks,
                            start,
                        )
                    ],
                )
                tokens_written += len(ranks)

    ordered = (
        encoded.drop("n_tokens")
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("doc_id", "ids")
    )
    return map_batches(ordered, "block binary", pack_blocks)


def _block(
    doc_ids: pa.Array, counts: np.ndarray, ranks: np.ndarray, start: int
) -> bytes:
    control, data = stream_vbyte.pack(ranks)
    header = HEADER.pack(
        MAGIC, len(doc_ids), doc_ids.null_count, len(ranks), len(data), start
    )
    return b"".join(
        [
            header,
            doc_ids.fill_null(0).to_numpy().astype("<i8"),
            counts.astype("<u4"),
            control,
            data,
        ]
    )


def _read_block(reader: pa.BufferReader, ranking: np.ndarray) -> Columns:
    def read_array(dtype: str, count: int) -> np.ndarray:
        return np.frombuffer(
            reader.read_buffer(count * np.dtype(dtype).itemsize), dtype, count
        )

    magic, n_rows, n_null_ids, n_tokens, n_data_bytes, start = HEADER.unpack(
        reader.read(HEADER.size)
    )
    if magic != MAGIC:
        raise ValueError("This is not a block of token ids.")
    doc_ids = read_array("<i8", n_rows)
    counts = read_array("<u4", n_rows)
    ids = ranking.take(
        stream_vbyte.unpack(
            read_array("u1", -(-n_tokens // 4)),
            read_array("u1", n_data_bytes),
            n_tokens,
        )
    )
    offsets = lengths_to_offsets(counts)
    if reader.read(1) != b"\n" or offsets[-1] != n_tokens:
        raise ValueError("A block of token ids is damaged.")
    packed = Strings(ids.view(np.uint8), 4 * offsets).as_binary()
    return (
        pa.array(doc_ids, mask=np.arange(n_rows) < n_null_ids),
        start + offsets[:-1],
        counts,
        packed,
    )
