"""Pack documents into training sequences by concatenating their token ids and chunking them.

The first pass tokenizes each partition and records every document's offset within it. Prefix sums
over the partition totals convert these to global offsets in a single token stream, which the second
pass splits into fixed-length windows. No tokens are shuffled, and only the last sequence can be
partially filled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.corpus import staged_bulk, utf8
from footfall.llm.ordering import exclusive_prefix_sum
from footfall.llm.tasks import map_batches
from footfall.llm.tokenizing import TOKEN_ID_DTYPE, Vocabulary, make_batch_tokenizer

SEQUENCE_LENGTH = 1024


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize `text` in partition order and split it into segments at sequence boundaries.

    Returns one row per segment: its `doc_id`, its token offset in the document (`start`), its
    `length`, the document's `doc_tokens`, its `sequence_id` and `offset` in that sequence, and its
    `ids` in the binary format used by `tokenizing`. Each token belongs to exactly one segment.

    Every row is a separate document, even if it is a duplicate or has a null id. Null or empty text
    produces only the end-of-document token. Other columns are ignored, and empty input gives empty
    output.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    tokenized = staged_bulk(_tokenize_with_offsets(docs, vocabulary), "tokens")
    totals = tokenized.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    # Safe to broadcast: one row per partition, regardless of the number of documents.
    partition_offsets = F.broadcast(
        totals.select(
            "part", exclusive_prefix_sum("tokens", ["part"]).alias("part_start")
        )
    )

    seq_len = sequence_length
    token_bytes = TOKEN_ID_DTYPE.itemsize
    # Using length(ids) here makes Spark fetch the ids once per document, not once per segment.
    last_token_sql = f"doc_start + length(ids) div {token_bytes} - 1"
    sequence_ids_sql = (
        f"explode(sequence(doc_start div {seq_len}, ({last_token_sql}) div {seq_len}))"
    )
    return (
        tokenized.join(partition_offsets, "part")
        .withColumn("doc_start", F.expr("part_start + place"))
        .withColumn("sequence_id", F.expr(sequence_ids_sql))
        .withColumn(
            "start", F.expr(f"greatest(sequence_id * {seq_len} - doc_start, 0)")
        )
        .withColumn("offset", F.expr(f"(doc_start + start) % {seq_len}"))
        .withColumn("length", F.expr(f"least(doc_tokens - start, {seq_len} - offset)"))
        .withColumn(
            "ids",
            F.expr(
                f"substring(ids, start * {token_bytes} + 1, length * {token_bytes})"
            ),
        )
        .select(
            "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"
        )
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per `sequence_id` with its `n_tokens`, `ids` and ordered segment `boundaries`.

    A short sequence is padded to `sequence_length`, unless its own length is a power of two.
    """
    segment = F.struct("offset", "length", "doc_id", "start", "ids")
    n_tokens = F.col("n_tokens")
    pad_length = (
        F.when(F.bit_count(n_tokens) > 1, sequence_length - n_tokens)
        .otherwise(0)
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()), pad_length)
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        segments.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(segment)).alias("pieces"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            F.concat(token_ids, padding).alias("ids"),
            F.transform("pieces", lambda x: x.dropFields("ids")).alias("boundaries"),
        )
    )


def _tokenize_with_offsets(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each document's `ids`, partition id (`part`) and token offset within it (`place`)."""
    tokenize = make_batch_tokenizer(vocabulary)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            ids = tokenize(batch["text"])
            token_counts = (
                pc.binary_length(ids).to_numpy().astype(np.int64)
                // TOKEN_ID_DTYPE.itemsize
            )
            offsets = running_total + np.cumsum(token_counts) - token_counts
            running_total += token_counts.sum()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "place": offsets,
                    "doc_tokens": token_counts,
                    "ids": ids,
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), utf8().alias("text")
    )
    schema = "doc_id bigint, place bigint, doc_tokens bigint, ids binary"
    return map_batches(texts, tokenize_partition, schema).withColumn(
        "part", F.spark_partition_id()
    )
