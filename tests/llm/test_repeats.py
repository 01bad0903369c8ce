"""Tests for repeated passages and the suffix array against brute-force substring enumeration."""

import hashlib
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import repeats
from footfall.llm.jobs import repeated_passages
from footfall.llm.prefix_free import build_suffix_array, parse_texts
from footfall.llm.repeats import cut_repeated_passages, with_repeated_spans
from tests.llm.support import (
    make_documents_df,
    replace_random_words,
    edge_case_records,
    random_text,
    load_sample_documents,
)
from tests.support import rows


def brute_force_spans(texts: list[bytes], min_length: int) -> list[tuple]:
    def hash_substrings(text):
        return (
            hash(text[start : start + min_length])
            for start in range(len(text) - min_length + 1)
        )

    counts = Counter(
        substring_hash for text in texts for substring_hash in hash_substrings(text)
    )
    spans_per_text = []
    for text in texts:
        mask = bytearray(len(text))
        for start, substring_hash in enumerate(hash_substrings(text)):
            if counts[substring_hash] > 1:
                mask[start : start + min_length] = b"x" * min_length
        spans_per_text.append(tuple(run.span() for run in re.finditer(b"x+", mask)))
    return spans_per_text


def assert_matches_brute_force(docs_df, records, min_length, **options):
    expected = brute_force_spans(
        [(record[1] or "").encode() for record in records], min_length
    )
    spans_df = with_repeated_spans(docs_df, min_length, **options).select(
        "doc_id", "text", "spans"
    )
    actual = Counter(
        (i, text, tuple(map(tuple, spans))) for i, text, spans in spans_df.collect()
    )
    assert actual == Counter(
        (*record[:2], spans) for record, spans in zip(records, expected)
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"a", b"b", b"\0", b"abab", b"a" * 9, b"\xffxyzxyzzy"])
        )
    ),
    st.integers(10, 31),
)
def test_suffix_array_from_prefix_free_parse_matches_brute_force(fragments, depth):
    texts = [b"".join(parts) for parts in fragments]
    parse = parse_texts(texts, depth)
    offsets, matches_next = build_suffix_array(parse)
    substrings = [parse.data[start : start + depth] for start in offsets]
    assert len(set(offsets)) == len(offsets)
    assert substrings == sorted(
        t[start : start + depth] for t in texts for start in range(len(t) - depth + 1)
    )
    assert matches_next.tolist() == [
        first == second for first, second in zip(substrings, substrings[1:])
    ]


def test_removes_only_repeated_bytes_from_sample(spark, sample_dir):
    docs = load_sample_documents(sample_dir)
    texts = [doc["text"].encode() for doc in docs]
    expected = []
    for doc, text, spans in zip(docs, texts, brute_force_spans(texts, 200)):
        remaining = bytearray(text)
        for start, end in reversed(spans):
            del remaining[start:end]
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (doc["doc_id"], len(text), len(text) - len(remaining), len(spans), digest)
        )
    assert rows(repeated_passages(spark, sample_dir)) == expected


def test_min_length_is_exact_and_matches_do_not_cross_documents(spark):
    def random_letters(seed, count):
        return "".join(random.Random(seed).choices("abcdefghijklmnop", k=count))

    shared_passage = random_letters(1, 200)
    short_passage = random_letters(2, 199)
    split_passage = random_letters(3, 300)
    texts = [
        f"1{shared_passage}2",
        f"3{shared_passage}4",
        f"5{short_passage}6",
        f"7{short_passage}8",
    ]
    texts += [split_passage[:150], split_passage[150:], split_passage]
    texts += [
        "z" * 200,
        "y" * 201,
        "xw" * 5000,
        f"{random_letters(4, 210)}-{random_letters(4, 210)}",
    ]
    records = list(enumerate(texts))
    assert_matches_brute_force(
        make_documents_df(spark, records, 1).sortWithinPartitions("doc_id"),
        records,
        200,
    )


@pytest.mark.parametrize("crowd", [1, 40, 10_000])
def test_boilerplate_detection_is_exact_at_any_hot_trigger_threshold(spark, crowd):
    line = random_text(1, 25)
    passage = random_text(2, 70)
    page = random_text(3, 300)
    texts = [
        f"{random_text(i, 30)} {line} {random_text(i % 9, 12)} {random_text(-i, 9)}"
        for i in range(10, 110)
    ]
    texts += [
        f"{random_text(i, i % 4)} {passage} {random_text(i + 1000, i % 7)}"
        for i in range(200, 300)
    ]
    texts += [replace_random_words(page, i, i % 6) for i in range(60)]
    records = list(enumerate(texts))
    assert_matches_brute_force(
        make_documents_df(spark, records, 7), records, 200, crowd=crowd
    )


def test_handles_multiple_shards_per_task(spark, two_tasks, monkeypatch):
    monkeypatch.setattr("footfall.llm.repeats._SHARD_TEXT_BYTES", 500)
    records = [
        (i, f"{random_text(i, 20)} {random_text(100 + i % 17, 50)} {i}")
        for i in range(40)
    ]
    assert_matches_brute_force(make_documents_df(spark, records, 5), records, 200)


def test_edge_case_spans_match_brute_force(odd):
    assert_matches_brute_force(odd, edge_case_records(), 25)


def test_removal_respects_utf8_boundaries_and_preserves_other_columns(spark, odd):
    # The two accented letters share their first UTF-8 byte, so it is part of the repeated span.
    passage = random_text(1, 60)
    records = [
        (1, f"a{passage}é!"),
        (2, f"b{passage}è?"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    trimmed_df = cut_repeated_passages(make_documents_df(spark, records))
    assert rows(trimmed_df, "doc_id", "text") == [
        (1, "a!"),
        (2, "b?"),
        (4, None),
        (5, ""),
    ]
    assert rows(cut_repeated_passages(odd)) == rows(odd.filter("NOT doc_id <=> 1"))


def test_handles_empty_input_and_rejects_too_small_min_length(empty):
    assert rows(cut_repeated_passages(empty)) == []
    with pytest.raises(ValueError, match="at least"):
        with_repeated_spans(empty, 5)


def test_finds_passages_and_runs_across_chunk_boundaries(spark):
    boundary = repeats.TEXT_CHUNK_BYTES
    long_text = random_text(1, 120_000, "abcdefghijklmnop")
    records = [
        (1, long_text),
        (2, long_text[boundary - 199 : boundary + 1]),
        (3, long_text[boundary + 150 : boundary + 349]),
    ]
    records += [
        (4, long_text[boundary : boundary + 200]),
        (5, f"<{'=' * (boundary + 300)}>"),
        (6, "ab" * boundary),
    ]
    assert_matches_brute_force(make_documents_df(spark, records), records, 200)


def test_a_long_run_of_one_character_is_parsed_in_bounded_memory():
    batch = pa.record_batch({"doc_key": [1], "text_key": [1], "text": [b"=" * 800_000]})
    tracemalloc.start()
    n_suffixes = sum(
        pieces["count"].sum() for pieces in repeats._iter_phrase_pieces(batch, 200)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_suffixes == 800_000 - 199 and peak_bytes < 100e6
