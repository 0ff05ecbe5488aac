"""Write and read a tokenized corpus as Huffman-encoded binary files.

The token ids of all documents form a single stream, in ascending `doc_id` order. The stream is
stored as three Parquet tables, so Spark handles file commits and any storage backend works:

- `code`: the code length (`bits`) of each observed `id`, which defines the canonical Huffman code.
- `segments/shard=N`: contiguous segments of the stream, up to about a million ids each. `payload`
  holds the encoded ids, and `checkpoints` the bit offset of each block of `block_tokens` ids.
  Blocks can be decoded independently. `doc_ids` and `doc_tokens` hold the document ids and token
  counts, and `offset` is the segment's token offset within its shard.
- `shards`: the `start` offset of each shard in the stream. This table is written last.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countinghouse.functions.expressions import nested_literal
from countinghouse.llm.arrays import sizes_to_offsets
from countinghouse.llm.batches import Batches, build_list_array
from countinghouse.llm.documents import select_document_texts
from countinghouse.llm.huffman import HuffmanCode, compute_code_lengths
from countinghouse.llm.tokens import (
    pack_token_ids,
    broadcast_tokenizer,
    tokenize_batches,
)
from countinghouse.sources.scratch import discard, materialize
from countinghouse.sources.storage import escape_glob

_HEADER_SCHEMA = "shard int, offset long, doc_ids array<long>, doc_tokens array<long>"
_SEGMENT_SCHEMA = (
    f"{_HEADER_SCHEMA}, block_tokens int, checkpoints array<long>, payload binary"
)
_CODE_SCHEMA = "id long, bits long"
_SHARD_SCHEMA = "shard long, start long"


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    max_code_bits: int = 18,
    block_tokens: int = 512,
) -> None:
    """Tokenize each document, append `end_id`, and write the encoded ids to `output_dir`.

    `output_dir` must not already contain token files. The Huffman code is built from corpus-wide
    token frequencies. A null or empty text produces only `end_id`. Rows with a null id are ignored,
    rows sharing an id are treated as one document, and an empty input reads back as empty.
    """
    spark = documents.sparkSession
    segments = materialize(
        _tokenize_in_order(documents, tokenizer_file, end_id), "token-ids"
    )
    ids, counts = _count_ids(segments)
    code_lengths = compute_code_lengths(counts, max_code_bits)
    codec = HuffmanCode(ids, code_lengths)

    def encode_segments(batches: Batches) -> Batches:
        for row in _iter_single_row_batches(batches):
            payload, checkpoints = codec.encode(_decompress_ids(row), block_tokens)
            yield (
                row.drop_columns("ids")
                .append_column("block_tokens", pa.array([block_tokens], pa.int32()))
                .append_column("checkpoints", _to_single_list_array(checkpoints))
                .append_column("payload", pa.array([payload], pa.binary()))
            )

    segments.mapInArrow(encode_segments, _SEGMENT_SCHEMA).write.parquet(
        f"{output_dir}/segments", partitionBy="shard", compression="none"
    )
    shard_sizes = segments.select(
        "shard", F.explode("doc_tokens").alias("size")
    ).groupBy("shard")
    shard_sizes = dict(shard_sizes.sum("size").collect())
    shard_ids = range(max(shard_sizes, default=0) + 1)
    shard_starts = list(
        accumulate(
            (shard_sizes.get(shard_id, 0) for shard_id in shard_ids[:-1]), initial=0
        )
    )
    spark.createDataFrame(pa.table({"id": ids, "bits": code_lengths})).write.parquet(
        f"{output_dir}/code"
    )
    shard_table = pa.table({"shard": list(shard_ids), "start": shard_starts})
    spark.createDataFrame(shard_table).write.parquet(f"{output_dir}/shards")
    discard(segments)


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read token files into one row per document: `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the offset in the token stream. `ids` is packed as little-endian uint32 values.
    """

    def read_table(name: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(escape_glob(f"{input_dir}/{name}"))

    code_lengths = np.array(
        read_table("code", _CODE_SCHEMA).collect(), np.int64
    ).reshape(-1, 2)
    codec = HuffmanCode(*code_lengths.T)
    shard_starts = [
        start for _, start in sorted(read_table("shards", _SHARD_SCHEMA).collect())
    ]

    def decode_segments(batches: Batches) -> Batches:
        for row in _iter_single_row_batches(batches):
            token_counts = row["doc_tokens"].flatten().to_numpy()
            offsets = sizes_to_offsets(token_counts)
            ids = codec.decode(
                row["payload"][0].as_py(),
                row["checkpoints"].flatten().to_numpy(),
                row["block_tokens"][0].as_py(),
                offsets[-1],
            )
            yield pa.record_batch(
                {
                    "doc_id": row["doc_ids"].flatten(),
                    "start": row["start"][0].as_py() + offsets[:-1],
                    "n_tokens": token_counts,
                    "ids": pack_token_ids(ids, offsets),
                }
            )

    return (
        read_table("segments", _SEGMENT_SCHEMA)
        .withColumn(
            "start",
            nested_literal(shard_starts, "array<bigint>")[F.col("shard")]
            + F.col("offset"),
        )
        .mapInArrow(
            decode_segments, "doc_id long, start long, n_tokens long, ids binary"
        )
    )


def _tokenize_in_order(
    documents: DataFrame, tokenizer_file: str, end_id: int
) -> DataFrame:
    """Tokenize documents into segments whose `ids` are not yet Huffman-encoded.

    Documents are range-partitioned by `doc_id`, and each partition becomes a shard.
    """
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_file)

    def tokenize_partition(batches: Batches) -> Batches:
        segment_offset = 0
        for batch, ids, doc_offsets in tokenize_batches(batches, tokenizer, end_id):
            yield pa.record_batch(
                {
                    "shard": batch["shard"][:1],
                    "offset": pa.array([segment_offset], pa.int64()),
                    "doc_ids": _to_single_list_array(batch["doc_id"]),
                    "doc_tokens": _to_single_list_array(np.diff(doc_offsets)),
                    "ids": pa.array([_compress_ids(ids)], pa.binary()),
                }
            )
            segment_offset += len(ids)

    return (
        select_document_texts(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("shard", F.spark_partition_id())
        .mapInArrow(tokenize_partition, f"{_HEADER_SCHEMA}, ids binary")
    )


def _count_ids(segments: DataFrame) -> np.ndarray:
    """Collect the distinct token ids and their counts. The vocabulary size bounds the result."""

    def count_tokens(batches: Batches) -> Batches:
        for row in _iter_single_row_batches(batches):
            ids, counts = np.unique(_decompress_ids(row), return_counts=True)
            yield pa.record_batch({"id": ids.astype(np.int64), "count": counts})

    totals = (
        segments.mapInArrow(count_tokens, "id long, count long")
        .groupBy("id")
        .sum("count")
    )
    return np.array(sorted(totals.collect()), np.int64).reshape(-1, 2).T


def _compress_ids(ids: np.ndarray) -> bytes:
    """Byte-shuffle and zstd-compress token ids for staging before Huffman encoding."""
    byte_planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def _decompress_ids(row: pa.RecordBatch) -> np.ndarray:
    num_bytes = 4 * int(row["doc_tokens"].flatten().to_numpy().sum())
    byte_planes = np.frombuffer(
        pa.decompress(row["ids"][0].as_buffer(), num_bytes, "zstd"), np.uint8
    )
    return np.stack(byte_planes.reshape(4, -1), axis=1).view("<u4").ravel()


def _iter_single_row_batches(batches: Batches) -> Batches:
    return (batch[i : i + 1] for batch in batches for i in range(len(batch)))


def _to_single_list_array(values: pa.Array | np.ndarray) -> pa.Array:
    return build_list_array(values, np.array([0, len(values)]))
