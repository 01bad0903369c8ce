"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions
and are stored bit-sliced: each slot holds one bit per language. ANDing an n-gram's slots therefore
gives a bitmask of all languages that contain it. A text is assigned the language with the most
hits, after correcting for each filter's expected false positives.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.corpus import isolate_columns, utf8
from footfall.llm.tasks import (
    chunk_by_size,
    map_batches,
    row_udf,
    mix64,
    iter_batch_rows,
)
from footfall.session import staged

UNDETERMINED = "und"

_SPACE = ord(" ")
_CHUNK_CHARS = 1 << 16
_SORT_BATCH_SIZE = 1 << 21
_MAX_BUFFERED_COUNTS = 1 << 20
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


@dataclass(frozen=True)
class FilterShape:
    """N-gram selection thresholds and sizing for the Bloom filters.

    An n-gram is characteristic of a language if it accounts for at least `min_share` of that
    language's n-grams and is at least `min_ratio` times as frequent there as in any other language.
    `min_share` bounds a filter's load regardless of corpus size; `min_ratio` excludes quotations
    and mislabeled text. Total size is capped at `max_bytes`, with at least eight slots per filter.
    """

    orders: tuple[int, ...] = (1, 3, 4)
    slot_bits: int = 22
    probes: int = 3
    min_share: float = 1e-6
    min_ratio: float = 0.25
    max_bytes: int = 1 << 26

    def fitted_to(self, num_languages: int) -> "FilterShape":
        """Return a copy sized to fit `max_bytes`, raising `min_share` as the slot count shrinks."""
        max_slot_bits = (
            self.max_bytes // max(-(-num_languages // 8), 1)
        ).bit_length() - 1
        slot_bits = max(min(self.slot_bits, max_slot_bits), 3)
        min_share = self.min_share * 2 ** (self.slot_bits - slot_bits)
        return replace(self, slot_bits=slot_bits, min_share=min_share)


@dataclass(frozen=True)
class LanguageFilters:
    """A trained model. Bit `i % 8` of `slices[i // 8]` holds the filter for `languages[i]`."""

    shape: FilterShape
    languages: tuple[str, ...]
    slices: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, text: str) -> np.ndarray:
        """Estimate the fraction of the text's n-grams that are characteristic of each language."""
        hits = np.zeros((len(self.slices), 8))
        num_ngrams = 0
        for ngrams in _hash_ngrams(text, self.shape.orders):
            slots = _bloom_positions(
                ngrams.view(np.int64), (ngrams >> 32).view(np.int64), self.shape
            )
            for slice_hits, bit_slice in zip(hits, self.slices):
                match_masks = np.bitwise_and.reduce([bit_slice[slot] for slot in slots])
                slice_hits += np.bincount(match_masks, minlength=256) @ _BITS_OF_BYTE
            num_ngrams += len(ngrams)
        hit_rates = hits.ravel()[: len(self.languages)] / max(num_ngrams, 1)
        fp_rates = self.false_positive_rates
        return ((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9)).clip(0, 1)


def train_language_filters(
    docs: DataFrame, shape: FilterShape = FilterShape()
) -> LanguageFilters:
    """Train on the full `text` of every row with a `lang` label, without deduplicating rows.

    Rows with no label or no letters are ignored; if none remain, the model has no languages. The
    filters are sized to `shape`'s memory limit regardless of language count or corpus size.
    """
    ngram_counts = staged(_count_ngrams(docs, shape.orders), "grams")
    lang_totals = ngram_counts.groupBy("lang").agg(F.sum("count").alias("total"))
    totals = lang_totals.orderBy(F.desc("total"), "lang").toArrow()
    indexed_totals = totals.append_column(
        "bit", pa.array(range(len(totals)), pa.int64())
    )
    languages = docs.sparkSession.createDataFrame(indexed_totals)
    shape = shape.fitted_to(len(totals))

    frequency = F.col("count") / F.col("total")
    threshold = F.max(frequency).over(Window.partitionBy("gram")) * shape.min_ratio
    selected_ngrams = (
        ngram_counts.join(languages, "lang")
        .filter(frequency >= shape.min_share)
        .withColumn("typical", frequency >= threshold)
        .filter("typical")
    )
    slices = _build_bit_slices(selected_ngrams, len(totals), shape)
    set_bit_counts = [
        np.count_nonzero(slices[bit // 8] & (1 << bit % 8))
        for bit in range(len(totals))
    ]
    fp_rates = (np.array(set_bit_counts) / slices.shape[1]) ** shape.probes
    return LanguageFilters(shape, tuple(totals["lang"].to_pylist()), slices, fp_rates)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred`, `score` and `margin` columns, replacing existing columns with those names.

    Predictions use only `text`, without truncation. `score` is the fraction of its n-grams in the
    best-matching filter, corrected for false positives, and `margin` is the gap to the second-best
    score. Ties go to the language with more training text. The result is "und" with a zero score
    and margin if the text is null or has no letters, or if the model has no languages.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)

    def predict_language(text_bytes: bytes) -> tuple[str, float, float]:
        model = broadcast_filters.value
        text = text_bytes.decode(errors="replace")
        if not model.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0
        scores = model.shares(text)
        *_, second_best, best = sorted([0.0, *scores])
        return model.languages[scores.argmax()], best, best - second_best

    prediction = row_udf(
        predict_language, "lang_pred string, score double, margin double"
    )(utf8())
    scored, input_cols = isolate_columns(
        docs.drop("lang_pred", "score", "margin"), verdict=prediction
    )
    return scored.select(*input_cols, "verdict.*")


@cache
def _build_case_folding_table() -> np.ndarray:
    """Build a code point lookup that lowercases letters, keeps marks and maps the rest to spaces."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    for char in filter(str.isprintable, map(chr, range(len(table)))):
        if unicodedata.category(char)[0] in "LM":
            table[ord(char)] = ord(char.lower()[0])
    return table


def _hash_ngrams(text: str, orders: tuple[int, ...]) -> Iterator[np.ndarray]:
    """Yield character n-gram hashes in chunks, with words lowercased and delimited by one space."""
    chars = _build_case_folding_table()[
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    ]
    in_word = chars != _SPACE
    chars = chars[np.append(True, in_word[1:] | in_word[:-1])]
    for start in range(0, len(chars) - 1, _CHUNK_CHARS):
        chunk = chars[start : start + _CHUNK_CHARS + max(orders) - 1].astype(np.uint64)
        hashes = [chunk]
        for order in range(1, max(orders)):
            hashes.append(hashes[-1][:-1] * 0x9E3779B97F4A7C15 + chunk[order:])
        yield mix64(
            np.concatenate([hashes[order - 1][:_CHUNK_CHARS] for order in orders])
        )


def _bloom_positions(low, high, shape: FilterShape) -> list:
    """Compute Bloom filter slots by double hashing the low and high halves of n-gram hashes."""
    slot_mask = (1 << shape.slot_bits) - 1
    return [(low + probe * high) & slot_mask for probe in range(shape.probes)]


def _count_ngrams(docs: DataFrame, orders: tuple[int, ...]) -> DataFrame:
    """Return the `count` per `lang` and `gram`, pre-aggregating in each task before the shuffle."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by(["lang", "gram"], use_threads=False)
        return groups.aggregate([("count", "sum")]).rename_columns(
            ["lang", "gram", "count"]
        )

    def iter_chunk_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            texts_by_lang = defaultdict(list)
            for lang, text_bytes in iter_batch_rows(batch):
                texts_by_lang[lang].append(text_bytes.decode(errors="replace"))
            for lang, texts in texts_by_lang.items():
                for chunk in chunk_by_size(
                    _hash_ngrams_in_texts(texts, orders), len, _SORT_BATCH_SIZE
                ):
                    ngrams, counts = np.unique(
                        np.concatenate(chunk), return_counts=True
                    )
                    columns = (
                        pa.repeat(lang, len(ngrams)),
                        ngrams.view(np.int64),
                        counts,
                    )
                    yield pa.table(list(columns), ["lang", "gram", "count"])

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tables in chunk_by_size(
            iter_chunk_counts(batches), len, _MAX_BUFFERED_COUNTS
        ):
            yield from merge_counts(tables).to_batches()

    labeled = docs.select(F.col("lang").cast("string"), utf8().alias("text")).dropna()
    partial_counts = map_batches(
        labeled, count_partition_ngrams, "lang string, gram bigint, count bigint"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def _hash_ngrams_in_texts(
    texts: list[str], orders: tuple[int, ...]
) -> Iterator[np.ndarray]:
    return (ngrams for text in texts for ngrams in _hash_ngrams(text, orders))


def _build_bit_slices(
    ngrams: DataFrame, num_languages: int, shape: FilterShape
) -> np.ndarray:
    """Set each row's `bit` in the slots of its `gram`. Spark packs eight slots per 64-bit word."""
    num_slots = 1 << shape.slot_bits
    low = F.pmod("gram", F.lit(num_slots))
    high = F.shiftrightunsigned("gram", 32)
    slots = F.array(
        *((low + probe * high) % num_slots for probe in range(shape.probes))
    )
    words = (
        ngrams.select("bit", F.explode(slots).alias("slot"))
        .groupBy(F.expr(f"((bit div 8) * {num_slots} + slot) div 8 AS position"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 8 * 8 + bit % 8))) AS bits"))
        .toArrow()
    )
    slices = np.zeros((-(-num_languages // 8), num_slots), np.uint8)
    slices.reshape(-1).view("<i8")[words["position"].to_numpy()] = words[
        "bits"
    ].to_numpy()
    return slices
