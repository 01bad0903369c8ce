"""Remove every passage that occurs more than once in a corpus, using suffix arrays.

A substring is repeated if its suffix matches an adjacent one in the corpus's suffix array. That
array is built in shards from a prefix-free parse (`prefix_free`): matching suffixes share the
trigger that ends their first phrase, so each trigger's range can be sorted independently.

1. All texts are parsed, and `phrase_sieve` drops phrases with a unique trigger and deduplicates
   those that match to the full depth. Only hashes are shuffled.
2. The remaining phrases are partitioned by trigger, along with the text that follows them. Each
   shard combines the suffix arrays of the dictionary and the parse, and compares adjacent suffixes.
3. A hot trigger, at the edge of very common boilerplate, has too many contexts for one shard. Its
   phrases are split into single suffixes, which are filtered again and spread across all tasks.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from footfall.llm.corpus import isolate_columns, utf8
from footfall.llm.phrase_sieve import PIECE_DTYPE, find_flagged_pieces
from footfall.llm.prefix_free import (
    MIN_DEPTH,
    build_suffix_array,
    enumerate_runs,
    parse_texts,
)
from footfall.llm.tasks import chunk_by_size, map_tuples, row_udf, iter_batch_rows
from footfall.operators.joins import join_skewed
from footfall.session import staged

MIN_REPEAT_BYTES = 200
HOT_GROUP_THRESHOLD = 1024
# Texts are parsed in chunks of this size, since every byte of a periodic text may start a phrase.
TEXT_CHUNK_BYTES = 1 << 18

_TEXT_KEY_COLUMNS = ["doc_key", "text_key"]
_SHARD_TEXT_BYTES = 16 << 20
_EXCERPT_BATCH_SIZE = 1000
_SUFFIX_BATCH_SIZE = 1 << 18
_SPANS_TYPE = "array<struct<start int, end int>>"


def with_repeated_spans(
    docs_df: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    crowd: int = HOT_GROUP_THRESHOLD,
) -> DataFrame:
    """Add a `spans` column: the maximal UTF-8 byte ranges of `text` covered by repeated substrings.

    A substring of `min_bytes` is repeated if it also starts at any other position, in the same text
    or another, including overlaps. Every occurrence is marked, and substrings never cross text
    boundaries. Spans are sorted, with `start` inclusive and `end` exclusive. `crowd` limits the
    number of contexts per trigger in a shard and does not affect the result.

    Null and empty texts have no spans. Long texts are parsed in chunks, without truncation.
    Duplicate rows count as repeats of each other, and ids may be null or non-unique. An existing
    `spans` column is replaced and all other columns are preserved. Empty input gives empty output.
    """
    if min_bytes < MIN_DEPTH:
        raise ValueError(f"min_bytes must be at least {MIN_DEPTH}")
    text_hash = F.xxhash64(utf8())
    keyed_df, input_cols = isolate_columns(
        docs_df.drop("spans"),
        "text",
        doc_key=F.coalesce(F.col("doc_id").cast("bigint"), text_hash),
        text_key=F.shiftright(text_hash, 32).cast("int"),
    )
    text_col = utf8().alias("text")
    total_bytes = docs_df.agg(F.sum(F.length(utf8()))).first()[0] or 0
    parallelism = docs_df.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil(total_bytes / _SHARD_TEXT_BYTES), parallelism)

    phrase_fn, suffix_fn = (
        partial(fn, depth=min_bytes)
        for fn in (_iter_phrase_pieces, _iter_suffix_pieces)
    )
    flagged_df = staged(
        find_flagged_pieces(
            keyed_df.select(*_TEXT_KEY_COLUMNS, text_col), phrase_fn, n_shards, crowd
        ),
        "sieved",
    )

    def get_flagged_texts(flag: str) -> DataFrame:
        # Keep all columns so that Spark reuses one shuffle of the texts for this and the final join.
        joined_df = join_skewed(
            keyed_df, _group_runs_by_text(flagged_df.filter(flag)), _TEXT_KEY_COLUMNS
        )
        return joined_df.select(
            *_TEXT_KEY_COLUMNS,
            "runs",
            text_col,
            *keyed_df.drop(*_TEXT_KEY_COLUMNS, "text").columns,
        )

    suffix_runs_df = _find_repeated_suffix_runs(
        get_flagged_texts("unsorted"), min_bytes
    )
    hot_suffixes_df = find_flagged_pieces(
        get_flagged_texts("crowded"), suffix_fn, n_shards, crowd
    )
    repeated_df = flagged_df.filter("repeated").union(
        hot_suffixes_df.filter("repeated")
    )
    runs_df = _group_runs_by_text(
        suffix_runs_df.union(repeated_df.select(*suffix_runs_df.columns))
    )

    def merge_runs(packed_runs: list[int]) -> list[tuple[int, int]]:
        starts, counts = _unpack_runs(packed_runs)
        ends = np.maximum.accumulate(starts + counts + min_bytes - 1)
        has_gap = starts[1:] > ends[:-1]
        return list(
            zip(starts[np.append(True, has_gap)], ends[np.append(has_gap, True)])
        )

    spans_df = runs_df.select(
        *_TEXT_KEY_COLUMNS, row_udf(merge_runs, _SPANS_TYPE)("runs").alias("spans")
    )
    spans_or_empty = F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans")
    return join_skewed(keyed_df, spans_df, _TEXT_KEY_COLUMNS, "left").select(
        *input_cols, spans_or_empty
    )


def bytes_outside_spans() -> Column:
    """Return the bytes of `text` with `spans` removed. A span may end inside a character."""

    def remove_span_bytes(text_bytes: bytes, spans: list[dict]) -> bytes:
        return b"".join(_slices_outside_spans(text_bytes, spans))

    return row_udf(remove_span_bytes, "binary")(utf8(), "spans")


def cut_repeated_passages(
    docs_df: DataFrame, min_bytes: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Remove the spans found by `with_repeated_spans` from each row's `text`.

    Partially covered characters are removed, and rows whose text is fully covered are dropped.
    Null and empty texts are unchanged, as are all other columns.
    """

    def remove_spans(text_bytes: bytes | None, spans: list[dict]) -> str | None:
        if text_bytes is None:
            return None
        return "".join(
            part.decode(errors="ignore")
            for part in _slices_outside_spans(text_bytes, spans)
        )

    isolated_df, input_cols = isolate_columns(docs_df, "doc_id", "text")
    first_span = F.get("spans", 0)
    is_fully_covered = (first_span["end"] - first_span["start"]) == F.length(utf8())
    return (
        with_repeated_spans(isolated_df, min_bytes)
        .filter(first_span.isNull() | ~is_fully_covered)
        .withColumn(
            "text",
            row_udf(remove_spans, "string")(F.col("text").cast("binary"), "spans"),
        )
        .select(*input_cols)
    )


def _slices_outside_spans(text_bytes: bytes, spans: list[dict]) -> list[bytes]:
    bounds = [
        0,
        *(span[field] for span in spans for field in ("start", "end")),
        len(text_bytes),
    ]
    return [text_bytes[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def _group_runs_by_text(pieces_df: DataFrame) -> DataFrame:
    """Collect each text's distinct suffix `runs`, with start and count packed into one bigint."""
    packed_run = F.shiftleft(F.col("start").cast("bigint"), 32) + F.col("count")
    return pieces_df.groupBy(*_TEXT_KEY_COLUMNS).agg(
        F.collect_set(packed_run).alias("runs")
    )


def _unpack_runs(packed_runs: list[int]) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.sort(packed_runs), 1 << 32)


def _hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    slices = map(data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return np.fromiter(map(xxh3_64_intdigest, slices), np.uint64, len(starts))


def _iter_phrase_pieces(batch: pa.RecordBatch, depth: int) -> Iterator[np.ndarray]:
    """Yield one piece per phrase of the texts, in arrays of bounded size."""
    chunk_groups = chunk_by_size(
        _iter_overlapping_chunks(batch, depth),
        lambda chunk: len(chunk[-1]),
        TEXT_CHUNK_BYTES,
    )
    piece_arrays = (_build_phrase_pieces(chunks, depth) for chunks in chunk_groups)
    return map(np.concatenate, chunk_by_size(piece_arrays, len, _SUFFIX_BATCH_SIZE))


def _iter_overlapping_chunks(
    batch: pa.RecordBatch, depth: int
) -> Iterator[tuple[int, int, int, bytes]]:
    """Yield the keys, start offset and bytes of each text chunk.

    Chunks overlap so that every substring of `depth` bytes lies in exactly one of them.
    """
    for doc_key, text_key, text in iter_batch_rows(batch):
        for start in range(0, len(text) - depth + 1, TEXT_CHUNK_BYTES):
            yield doc_key, text_key, start, text[
                start : start + TEXT_CHUNK_BYTES + depth - 1
            ]


def _build_phrase_pieces(chunks: list[tuple], depth: int) -> np.ndarray:
    *location_cols, texts = zip(*chunks)
    parse = parse_texts(texts, depth)
    phrase_idx = np.flatnonzero(parse.n_deep)
    text_idx = parse.text_no[phrase_idx]
    start = parse.start[phrase_idx]
    count = parse.n_deep[phrase_idx]
    pieces = np.zeros(len(phrase_idx), PIECE_DTYPE)
    for name, values in zip([*_TEXT_KEY_COLUMNS, "start"], location_cols):
        pieces[name] = np.array(values)[text_idx]
    pieces["start"] += start - parse.bounds[text_idx]
    pieces["count"] = count
    pieces["trigger"] = _hash_slices(
        parse.data, parse.stop[phrase_idx], parse.end[phrase_idx]
    )
    pieces["context"] = _hash_slices(parse.data, start, start + count + depth - 1)
    return pieces


def _iter_excerpts(
    rows: Iterator[tuple], depth: int
) -> Iterator[tuple[int, int, int, bytes]]:
    """Yield the keys, start offset and context of each suffix run."""
    for doc_key, text_key, runs, text, *_ in rows:
        for start, count in zip(*(column.tolist() for column in _unpack_runs(runs))):
            yield doc_key, text_key, start, text[start : start + count + depth - 1]


def _iter_suffix_pieces(batch: pa.RecordBatch, depth: int) -> Iterator[np.ndarray]:
    """Yield one piece per suffix in the runs, using its context as its trigger as well."""

    def count_suffixes(excerpt: tuple) -> int:
        return len(excerpt[-1]) - depth + 1

    for excerpts in chunk_by_size(
        _iter_excerpts(iter_batch_rows(batch), depth),
        count_suffixes,
        _SUFFIX_BATCH_SIZE,
    ):
        *location_cols, contexts = zip(*excerpts)
        run_idx, offsets = enumerate_runs(
            np.array([count_suffixes(excerpt) for excerpt in excerpts])
        )
        substrings = (
            contexts[i][offset : offset + depth]
            for i, offset in zip(run_idx.data, offsets.data)
        )
        digests = np.frombuffer(b"".join(map(xxh3_128_digest, substrings)), np.uint64)
        pieces = np.zeros(len(run_idx), PIECE_DTYPE)
        for name, values in zip([*_TEXT_KEY_COLUMNS, "start"], location_cols):
            pieces[name] = np.array(values)[run_idx]
        pieces["start"] += offsets
        pieces["count"], pieces["trigger"], pieces["context"] = (
            1,
            digests[::2],
            digests[1::2],
        )
        yield pieces


def _find_repeated_suffix_runs(texts_df: DataFrame, depth: int) -> DataFrame:
    """Return the runs of suffixes in `texts_df` that match an adjacent suffix array entry."""

    def extract_excerpts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for excerpts in chunk_by_size(
            _iter_excerpts(rows, depth), lambda _: 1, _EXCERPT_BATCH_SIZE
        ):
            parse = parse_texts([excerpt[-1] for excerpt in excerpts], depth)
            first_phrases = np.flatnonzero(parse.n_deep)
            triggers = _hash_slices(
                parse.data, parse.stop[first_phrases], parse.end[first_phrases]
            ).view(np.int64)
            for trigger, excerpt in zip(triggers.tolist(), excerpts, strict=True):
                yield trigger, *excerpt

    def compare_adjacent_suffixes(rows: Iterator[tuple]) -> Iterator[tuple]:
        trigger_groups = (
            list(excerpts) for _, excerpts in groupby(rows, itemgetter(0))
        )
        for shard in chunk_by_size(trigger_groups, len, _EXCERPT_BATCH_SIZE):
            excerpts = [excerpt for group in shard for excerpt in group]
            parse = parse_texts([excerpt[-1] for excerpt in excerpts], depth)
            suffix_array, matches_next = build_suffix_array(parse)
            is_repeated = np.zeros(len(parse.data), bool)
            is_repeated[suffix_array[:-1][matches_next]] = is_repeated[
                suffix_array[1:][matches_next]
            ] = True
            run_starts, run_ends = (
                np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
            )
            excerpt_idx = np.searchsorted(parse.bounds, run_starts, "right") - 1
            offsets = run_starts - parse.bounds[excerpt_idx]
            counts = run_ends - run_starts
            for i, offset, count in zip(
                excerpt_idx.tolist(), offsets.tolist(), counts.tolist()
            ):
                _, doc_key, text_key, start, _ = excerpts[i]
                yield doc_key, text_key, start + offset, count

    location_schema = "doc_key bigint, text_key int, start int"
    excerpts_df = map_tuples(
        texts_df, extract_excerpts, f"trigger bigint, {location_schema}, context binary"
    )
    partitioned_df = excerpts_df.repartition("trigger").sortWithinPartitions("trigger")
    return map_tuples(
        partitioned_df, compare_adjacent_suffixes, f"{location_schema}, count int"
    )
