"""Test prefix hashes against direct string comparison."""

import re
import tracemalloc
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.fingerprints import (
    PrefixHashes,
    longest_common_extension,
    compare_versions,
    fingerprint,
)
from tests.llm.support import replace_random_words, random_text
from tests.support import make_df, rows

TEXTS = st.text("ab\0é😀", max_size=25)
POSITIONS = st.integers(0, 25)


def reference_similarity(text: str, other: str) -> float:
    min_len, max_len = sorted((len(text), len(other)))
    prefix_len, suffix_len = (
        len(commonprefix([text[::step], other[::step]])) for step in (1, -1)
    )
    if (middle_len := min_len - prefix_len - suffix_len) <= 0:
        return min_len / max_len if max_len else 1
    middles = [s[prefix_len : len(s) - suffix_len] for s in (text, other)]
    probe_len = max(middle_len // 16, 16)

    def count_matching_chars(span: slice) -> int:
        runs = re.finditer(
            b"\1+", bytes(map(str.__eq__, middles[0][span], middles[1][span]))
        )
        return sum(
            len(run[0])
            for run in runs
            if run.end() // probe_len > -(-run.start() // probe_len)
        )

    return (
        prefix_len
        + max(map(count_matching_chars, (slice(middle_len), slice(-middle_len, None))))
        + suffix_len
    ) / max_len


@settings(max_examples=500, database=None)
@given(TEXTS, TEXTS, TEXTS, POSITIONS, POSITIONS, POSITIONS)
def test_spans_and_extensions_match_string_comparison(
    prefix, other_prefix, suffix, pos, other_pos, length
):
    text = prefix + suffix
    other = other_prefix + suffix
    pos = min(pos, len(text))
    other_pos = min(other_pos, len(other))
    hashes = PrefixHashes(text.encode())
    other_hashes = PrefixHashes(other.encode(), max_entries=7)
    forward_len = len(commonprefix([text[pos:], other[other_pos:]]))
    backward_len = len(commonprefix([text[:pos][::-1], other[:other_pos][::-1]]))
    assert hashes.spans_equal(pos, other_hashes, other_pos, length) == (
        length <= forward_len
    )
    assert hashes.extension(pos, other_hashes, other_pos) == forward_len
    assert (
        hashes.extension(pos, other_hashes, other_pos, backwards=True) == backward_len
    )
    assert hashes.extension(len(prefix), other_hashes, len(other_prefix)) == len(suffix)
    assert (hashes.fingerprint() == other_hashes.fingerprint()) == (text == other)
    assert (hashes.likeness(other_hashes) == 1) == (text == other)


def test_thue_morse_strings_do_not_collide():
    texts = (
        "".join(alphabet[i.bit_count() % 2] for i in range(4096))
        for alphabet in ("ab", "ba")
    )
    assert len({PrefixHashes(text.encode()).fingerprint() for text in texts}) == 2


def test_compare_versions_scores_fraction_of_matching_text(spark):
    long_text = random_text(1, 50_000)
    pairs = [("abcdefgh", "abXdefgh"), ("abc", "abcabc"), (None, ""), ("a", None)]
    pairs.append((long_text, long_text + "!"))
    versions_df = make_df(
        spark, "n int, old string, new string", [(n, *p) for n, p in enumerate(pairs)]
    )
    result_df = compare_versions(versions_df, "old", "new")
    similarities = [value for _, value in rows(result_df, "n", "new_likeness")]
    assert similarities == [7 / 8, 0.5, 1, 0, len(long_text) / (len(long_text) + 1)]


@pytest.mark.parametrize("words", [40, 400, 30_000])
def test_similarity_counts_matches_after_a_mismatch(words):
    text = random_text(1, words)
    hashes = PrefixHashes(f"a{text}b".encode())
    assert hashes.likeness(PrefixHashes(f"c{text}d".encode())) == len(text) / (
        len(text) + 2
    )
    substituted = f"a{text.replace('zuzu', 'yuyu')}b"
    for other in (
        replace_random_words(text, 1, 3),
        text[9:],
        random_text(2, words),
        substituted,
    ):
        other_hashes = PrefixHashes(other.encode(), max_entries=50_000)
        assert hashes.likeness(other_hashes) == reference_similarity(f"a{text}b", other)


def test_peak_memory_is_bounded_for_20_mb_text():
    raw = b"=" * 20_000_000
    tracemalloc.start()
    hashes = PrefixHashes(raw)
    other_hashes = PrefixHashes(raw[:12_345_678] + b"!")
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert hashes.extension(5, other_hashes, 0) == 12_345_678 and peak_bytes < 150e6


def test_extension_is_zero_for_null_or_out_of_range_positions(spark):
    positions = [(1, 2), (0, 0), (None, 2), (-1, 2), (9, 2)]
    records = [(n, "xéabc", "yyéabd", *pair) for n, pair in enumerate(positions)]
    df = make_df(spark, "n int, a string, b string, i int, j int", records)
    actual = rows(df.select("n", longest_common_extension("a", "i", "b", "j")))
    assert [length for _, length in actual] == [3, 0, 0, 0, 0]


def test_edge_case_fingerprints_match_only_for_equal_texts(odd, empty):
    result_df = compare_versions(odd, "text", "source").withColumn(
        "alone", fingerprint()
    )
    actual = {
        (text or "", *rest)
        for text, *rest in rows(result_df, "text", "fingerprint", "alone")
    }
    assert (
        len(actual)
        == len({row[0] for row in actual})
        == len({row[1] for row in actual})
    )
    assert all(
        from_comparison == standalone for _, from_comparison, standalone in actual
    )
    assert rows(compare_versions(empty, "text", "source")) == []
