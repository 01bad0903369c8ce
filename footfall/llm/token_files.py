"""A compact binary store of token ids, sorted by ascending `doc_id`.

Token ids are replaced by their frequency rank in the corpus, most frequent first, and the ranks are
encoded with `vbyte`. The 256 most common tokens thus take ten bits each. A store is a directory of:

- `shards/*.tok`, one file per range of documents. All numbers are little-endian. A file starts with
  the magic bytes `FFTOKEN1`, the number of ranks (uint32) and the token id of each rank (uint32).
  Blocks follow, each with the document, control byte and data byte counts (uint64 each), the CRC-32
  of the block body (uint32), an index entry per document, the control bytes and the data bytes. An
  entry holds the document id (int64), a not-null flag (one byte) and the token count (uint32). Each
  document starts a new control byte.
- `manifest`, a Parquet table of shard numbers, file names and sizes. Spark commits it last. Files
  that it does not list are orphans from failed tasks and are never read.
"""

import math
import struct
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import vbyte
from footfall.llm.corpus import staged_bulk, utf8
from footfall.llm.ordering import (
    compute_range_bounds,
    range_index,
    exclusive_prefix_sum,
)
from footfall.llm.tasks import (
    repartition_by_shard,
    chunk_by_size,
    create_file,
    map_batches,
    map_tuples,
    open_file,
    batch_udf,
    row_udf,
)
from footfall.llm.tokenizing import TOKEN_ID_DTYPE, Vocabulary, make_batch_tokenizer
from footfall.sinks.files import exists, qualify_path

SHARD_TOKENS = 1 << 24

_MAGIC = b"FFTOKEN1"
_FILE_HEADER = struct.Struct("<8sI")
_BLOCK_HEADER = struct.Struct("<QQQI")
_DOC_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_BLOCK_TOKENS = 1 << 16
_MANIFEST_SCHEMA = "shard int, file string, n_docs bigint, n_tokens bigint"


def write_token_files(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    store_dir: str,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize every row's full `text` and write a new store to `store_dir` in shared storage.

    A null or empty text is stored as just the end token. Every row is stored, including duplicates.
    Rows with the same `doc_id` are adjacent and in deterministic order, and null ids come last.
    Other columns are ignored, and empty input gives an empty store. An existing store is never
    overwritten.
    """
    spark = docs_df.sparkSession
    store_dir = qualify_path(spark, store_dir)
    if exists(spark, f"{store_dir}/manifest"):
        raise FileExistsError(f"{store_dir} already holds token files")
    token_ids = batch_udf(make_batch_tokenizer(vocabulary), "binary")(utf8())
    tokenized_df = docs_df.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), token_ids.alias("ids")
    )
    tokenized_df = staged_bulk(tokenized_df, "tokens")

    ranked_ids, total_tokens = _rank_ids_by_frequency(tokenized_df)
    rank_by_id = np.zeros(int(ranked_ids.max(initial=0)) + 1, TOKEN_ID_DTYPE)
    rank_by_id[ranked_ids] = np.arange(len(ranked_ids))

    def encode_ranks(packed_ids: bytes) -> tuple[int, bytes, bytes]:
        ranks = rank_by_id.take(np.frombuffer(packed_ids, TOKEN_ID_DTYPE))
        return len(ranks), *vbyte.encode(ranks)

    def write_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            yield shard, *_write_shard(
                store_dir, ranked_ids, (row[1:] for row in shard_rows)
            )

    n_shards = max(
        math.ceil(total_tokens / shard_tokens), spark.sparkContext.defaultParallelism
    )
    shard_col = range_index(
        "doc_id", compute_range_bounds(tokenized_df, "doc_id", n_shards)
    )
    encoded_col = row_udf(encode_ranks, "n_tokens bigint, control binary, data binary")(
        "ids"
    )
    sharded_df = tokenized_df.select(
        shard_col.alias("shard"), "doc_id", encoded_col.alias("coded")
    )
    sort_keys = F.asc_nulls_last("doc_id"), "n_tokens", "control", "data"
    sorted_df = repartition_by_shard(
        sharded_df.select("shard", "doc_id", "coded.*"), n_shards, *sort_keys
    )
    map_tuples(sorted_df, write_shards, _MANIFEST_SCHEMA).write.parquet(
        f"{store_dir}/manifest"
    )


def read_token_files(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read each stored document's `doc_id`, global token offset (`start`), `n_tokens` and `ids`.

    Ranks are mapped back to the original token ids and packed as in `tokenizing`. Shards are read
    in parallel, each one block at a time. A corrupt or truncated file raises an error.
    """
    store_dir = qualify_path(spark, store_dir)
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{store_dir}/manifest")

    def read_shards(shards: Iterator[tuple]) -> Iterator[tuple]:
        for _, file_name, start, n_tokens in shards:
            end = start + n_tokens
            for doc_id, token_ids in _read_shard(f"{store_dir}/shards/{file_name}"):
                yield doc_id, start, len(token_ids), token_ids.tobytes()
                start += len(token_ids)
            if start != end:
                raise ValueError(
                    f"{file_name} does not hold the tokens that the manifest lists"
                )

    start_col = exclusive_prefix_sum("n_tokens", ["shard"]).alias("start")
    shards_df = manifest_df.select("shard", "file", start_col, "n_tokens")
    partitioned_df = repartition_by_shard(shards_df, manifest_df.count())
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_tuples(partitioned_df, read_shards, schema)


def _rank_ids_by_frequency(tokenized_df: DataFrame) -> tuple[np.ndarray, int]:
    """Return the used token ids, by descending frequency and then id, and the total token count.

    The data collected to the driver is bounded by the vocabulary size.
    """

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.bincount(
                np.frombuffer(b"".join(batch["ids"].to_pylist()), TOKEN_ID_DTYPE)
            )
            used_ids = np.flatnonzero(counts)
            yield pa.record_batch({"id": used_ids, "count": counts[used_ids]})

    partial_counts_df = map_batches(
        tokenized_df.select("ids"), count_ids, "id bigint, count bigint"
    )
    counts = (
        partial_counts_df.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    ranked = counts.sort_by([("count", "descending"), ("id", "ascending")])
    return ranked["id"].to_numpy().astype(TOKEN_ID_DTYPE), int(
        ranked["count"].to_numpy().sum()
    )


def _write_shard(
    store_dir: str, ranked_ids: np.ndarray, docs: Iterator[tuple]
) -> tuple[str, int, int]:
    """Write `docs`, tuples of (doc_id, n_tokens, control, data), to a new shard file.

    Return the file name, document count and token count.
    """
    file_name, stream = create_file(f"{store_dir}/shards", ".tok")
    n_docs = n_tokens = 0
    with stream:
        stream.write(_FILE_HEADER.pack(_MAGIC, len(ranked_ids)) + ranked_ids.tobytes())
        for block in chunk_by_size(docs, itemgetter(1), _BLOCK_TOKENS):
            doc_ids, sizes, *encoded = zip(*block)
            control, data = map(b"".join, encoded)
            entries = [
                (doc_id or 0, doc_id is not None, size)
                for doc_id, size in zip(doc_ids, sizes)
            ]
            body = np.array(entries, _DOC_ENTRY_DTYPE).tobytes() + control + data
            stream.write(
                _BLOCK_HEADER.pack(
                    len(block), len(control), len(data), zlib.crc32(body)
                )
            )
            stream.write(body)
            n_docs, n_tokens = n_docs + len(block), n_tokens + sum(sizes)
    return file_name, n_docs, n_tokens


def _read_shard(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    with open_file(path) as stream:
        magic, n_ranks = _FILE_HEADER.unpack(stream.read(_FILE_HEADER.size))
        if magic != _MAGIC:
            raise ValueError(f"{path} is not a token file")
        ranked_ids = np.frombuffer(
            stream.read(n_ranks * TOKEN_ID_DTYPE.itemsize), TOKEN_ID_DTYPE
        )
        while header := stream.read(_BLOCK_HEADER.size):
            n_docs, control_size, data_size, checksum = _BLOCK_HEADER.unpack(header)
            control_start = n_docs * _DOC_ENTRY_DTYPE.itemsize
            data_start = control_start + control_size
            body = stream.read(data_start + data_size)
            if zlib.crc32(body) != checksum:
                raise ValueError(f"{path} has a damaged block")
            token_ids = ranked_ids.take(
                vbyte.decode(body[control_start:data_start], body[data_start:])
            )
            offset = 0
            for doc_id, has_id, size in np.frombuffer(
                body, _DOC_ENTRY_DTYPE, n_docs
            ).tolist():
                yield doc_id if has_id else None, token_ids[offset : offset + size]
                offset += size + -size % vbyte.GROUP_SIZE
