"""Document fingerprinting with polynomial prefix hashes.

Entry i of a text's prefix array is the sum of its first i code points, each multiplied by a power
of a base, modulo a prime. Two entries give the hash of the span between them, so any two spans can
be compared in constant time, and binary search finds the longest common extension of two texts.

Three primes are combined. This guards against accidental collisions, but not adversarial ones.
"""

from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.corpus import utf8
from footfall.llm.tasks import row_udf

# The three largest primes below 2^32, each with an arbitrary base.
_PRIMES = (4_294_967_291, 4_294_967_279, 4_294_967_231)
_BASES = (2_654_435_761, 2_246_822_519, 3_266_489_917)

MAX_ENTRIES = 1 << 20
_CHUNK_SIZE = 1 << 16
# Target probe count and minimum probe length for comparing the differing middle of two texts.
_PROBES, _LEAST_PROBE = 16, 16


@cache
def _powers(base: int, prime: int) -> np.ndarray:
    """Return the powers of `base` modulo `prime` for one chunk."""
    powers = np.ones(1, np.uint64)
    while len(powers) < _CHUNK_SIZE:
        powers = np.append(powers, powers * pow(base, len(powers), prime) % prime)
    return powers


class _PrefixArray:
    """Stores every `stride`-th prefix hash for one base and prime; computes the rest on demand."""

    def __init__(self, text: str, stride: int, base: int, prime: int):
        self._text = text
        self._stride = stride
        self._base = base
        self.prime = prime
        powers = _powers(base, prime)
        entries = [np.zeros(1, np.uint64)]
        step = _CHUNK_SIZE // stride * stride
        for start in range(0, len(text), step):
            code_points = np.frombuffer(
                text[start : start + step].encode("utf-32-le"), "<u4"
            )
            # 2^32 reduced terms fit in a uint64, so the modulo of the sums is deferred until read.
            sums = np.cumsum((code_points + 1) * powers[: len(code_points)] % prime)[
                stride - 1 :: stride
            ]
            if start:
                sums = sums % prime * pow(base, start, prime) % prime + entries[-1][-1]
            entries.append(sums)
        self._entries = np.concatenate(entries).data
        self._powers = powers.data

    def power(self, exponent: int) -> int:
        return (
            self._powers[exponent]
            if exponent < _CHUNK_SIZE
            else pow(self._base, exponent, self.prime)
        )

    def entry(self, index: int) -> int:
        total = self._entries[index // self._stride]
        while index % self._stride:
            index -= 1
            total += (ord(self._text[index]) + 1) * self.power(index)
        return total


class PrefixHashes:
    """Prefix hash arrays for one UTF-8 text. Positions are zero-based code point offsets.

    Each array holds at most `max_entries`, by default 24 MB in total on top of the text itself.
    """

    def __init__(self, text_bytes: bytes, max_entries: int = MAX_ENTRIES):
        text = text_bytes.decode(errors="replace")
        self.length = len(text)
        stride = len(text) // max_entries + 1
        self._arrays = [
            _PrefixArray(text, stride, *pair) for pair in zip(_BASES, _PRIMES)
        ]

    def fingerprint(self) -> str:
        """Return the length and hashes of the full text as 32 hexadecimal digits."""
        parts = self.length, *(
            array.entry(self.length) % array.prime for array in self._arrays
        )
        return "".join(f"{part:08x}" for part in parts)

    def spans_equal(
        self, start: int, other: "PrefixHashes", other_start: int, length: int
    ) -> bool:
        """Return whether the two spans of the given `length` are in bounds and equal."""
        max_length = min(self.length - start, other.length - other_start)
        if min(start, other_start) < 0 or not 0 <= length <= max_length:
            return False
        for array, other_array in zip(self._arrays, other._arrays):
            span_hash = array.entry(start + length) - array.entry(start)
            other_hash = other_array.entry(other_start + length) - other_array.entry(
                other_start
            )
            if (
                span_hash * array.power(other_start) - other_hash * array.power(start)
            ) % array.prime:
                return False
        return True

    def extension(
        self,
        start: int,
        other: "PrefixHashes",
        other_start: int,
        backwards: bool = False,
    ) -> int:
        """Return how many code points match after the two positions, or before if `backwards`."""

        def is_match(length: int) -> bool:
            shift = length if backwards else 0
            return self.spans_equal(start - shift, other, other_start - shift, length)

        if not is_match(1):
            return 0
        low, high = 1, min(self.length, other.length)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if is_match(middle) else (low, middle - 1)
        return low

    def likeness(self, other: "PrefixHashes") -> float:
        """Return the similarity of two texts as the matching fraction of the longer one.

        Counts the common prefix and suffix. The remaining middle sections are compared both
        left-aligned and right-aligned, and the better match is added.
        """
        shorter, longer = sorted((self.length, other.length))
        prefix = self.extension(0, other, 0)
        suffix = self.extension(self.length, other, other.length, backwards=True)
        if (middle := shorter - prefix - suffix) <= 0:
            return shorter / longer if longer else 1.0
        alignments = {
            (prefix, prefix),
            (self.length - suffix - middle, other.length - suffix - middle),
        }
        matched = max(
            self._agreement(pos, other, other_pos, middle)
            for pos, other_pos in alignments
        )
        return (prefix + matched + suffix) / longer

    def _agreement(
        self, start: int, other: "PrefixHashes", other_start: int, length: int
    ) -> int:
        """Return the total length of matching runs in two spans that fully cover a probe."""
        probe_size = max(length // _PROBES, _LEAST_PROBE)
        matched = 0
        match_end = 0
        for offset in range(0, length - probe_size + 1, probe_size):
            span_args = start + offset, other, other_start + offset
            if offset >= match_end and self.spans_equal(*span_args, probe_size):
                match_end = min(offset + self.extension(*span_args), length)
                matched += match_end - max(
                    offset - self.extension(*span_args, backwards=True), 0
                )
        return matched


def fingerprint(column: str = "text") -> Column:
    """Fingerprint a text column. Equal texts get equal fingerprints; null is treated as empty."""

    def fingerprint_text(text_bytes: bytes) -> str:
        return PrefixHashes(text_bytes).fingerprint()

    return row_udf(fingerprint_text, "string")(utf8(column))


def longest_common_extension(
    text: str, start: str, other: str, other_start: str
) -> Column:
    """Count the matching code points of two text columns, starting at two position columns.

    Spans at those positions are equal up to that length. Null or out-of-range positions give 0.
    """

    def compute_extension(
        text_bytes: bytes, pos: int, other_bytes: bytes, other_pos: int
    ) -> int:
        return PrefixHashes(text_bytes).extension(
            pos, PrefixHashes(other_bytes), other_pos
        )

    pos, other_pos = (F.coalesce(column, F.lit(-1)) for column in (start, other_start))
    return row_udf(compute_extension, "bigint")(utf8(text), pos, utf8(other), other_pos)


def compare_versions(df: DataFrame, text: str, *versions: str) -> DataFrame:
    """Fingerprint the `text` column and each of its `versions`, and score their similarity.

    Adds `fingerprint` and, for each version v, `v_fingerprint` and `v_likeness`. Existing columns
    with those names are replaced and all others are preserved. Similarity ranges from 0 to 1
    (identical) and is computed from the prefix arrays, whose last entries form the fingerprint.
    Texts can be of any length, and null is treated as empty. Rows are processed independently, so
    duplicate rows get identical results.
    """

    def compare_texts(
        text_bytes: bytes, *others: bytes
    ) -> tuple[str, list[tuple[str, float]]]:
        hashes = PrefixHashes(text_bytes)
        comparisons = [
            (h.fingerprint(), hashes.likeness(h)) for h in map(PrefixHashes, others)
        ]
        return hashes.fingerprint(), comparisons

    schema = "fingerprint string, versions array<struct<fingerprint string, likeness double>>"
    result = row_udf(compare_texts, schema)(*map(utf8, (text, *versions)))
    columns = {"fingerprint": result["fingerprint"]}
    for position, version in enumerate(versions):
        for field in ("fingerprint", "likeness"):
            columns[f"{version}_{field}"] = result["versions"][position][field]
    return df.withColumns(columns)
