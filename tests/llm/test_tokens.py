"""Tests for tokenization, packing and token files, using full-text tokenization as a reference."""

import zlib
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from footfall.llm import vbyte
from footfall.llm.jobs import (
    EXPORT_VOCABULARY,
    PACKING_VOCABULARY,
    exported_tokens,
    packed_pieces,
)
from footfall.llm.packing import assemble_sequences, pack_documents
from footfall.llm.token_files import read_token_files, write_token_files
from footfall.llm.tokenizing import PieceEncoder
from tests.llm.support import (
    make_documents_df,
    edge_case_records,
    random_text,
    load_sample_documents,
)
from tests.support import rows

FRAGMENTS = [
    *"aaabZ  \n\n\t\r\x0b\x1c\x00.,'!#09sdéÉ×ßİΣσς中😀́̈́ \u0085 　ᅡᄀ",
    *("'s", "'ll", "the", " word", "<|endoftext|>", "<|ENDOFTEXT|>", "</w>"),
]
PARTS = st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")
TEXTS = st.lists(PARTS, max_size=30).map("".join)


@cache
def tokenizer(vocabulary) -> Tokenizer:
    return Tokenizer.from_file(vocabulary.path())


@cache
def encoder(vocabulary) -> PieceEncoder:
    return PieceEncoder(tokenizer(vocabulary))


def reference_token_ids(vocabulary, text: str | None) -> list[int]:
    encoding = tokenizer(vocabulary).encode(text or "", add_special_tokens=False)
    return [*encoding.ids, vocabulary.end_id]


def pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("vocabulary", [PACKING_VOCABULARY, EXPORT_VOCABULARY])
@settings(max_examples=500, deadline=None, database=None)
@given(texts=st.lists(TEXTS, max_size=6))
def test_piece_encoder_matches_full_text_tokenization(vocabulary, texts):
    expected = [pack_ids(reference_token_ids(vocabulary, text)[:-1]) for text in texts]
    assert encoder(vocabulary).encode([text.encode() for text in texts]) == expected


def test_piece_encoder_falls_back_to_full_text_when_splitting_is_unsafe():
    prefix_tokenizer = Tokenizer.from_file(PACKING_VOCABULARY.path())
    prefix_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert PieceEncoder(prefix_tokenizer).encode([b"a, b."]) == [
        pack_ids(prefix_tokenizer.encode("a, b.").ids)
    ]


def test_sample_documents_are_packed_without_gaps(spark, sample_dir):
    docs = load_sample_documents(sample_dir)
    ids_by_doc = {
        doc["doc_id"]: reference_token_ids(PACKING_VOCABULARY, doc["text"])
        for doc in docs
    }
    columns = (
        "sequence_id",
        "offset",
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
    )
    global_offset, token_counts = 0, Counter()
    for *position, doc_id, start, length, crc, doc_tokens in rows(
        packed_pieces(spark, sample_dir), *columns
    ):
        assert (
            tuple(position) == divmod(global_offset, 1024)
            and 0 < length <= 1024 - position[1]
        )
        assert (start, doc_tokens) == (token_counts[doc_id], len(ids_by_doc[doc_id]))
        assert crc == zlib.crc32(pack_ids(ids_by_doc[doc_id][start : start + length]))
        global_offset += length
        token_counts[doc_id] += length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}


def test_sequences_contain_each_edge_case_document_exactly_once(odd):
    sequences_df = assemble_sequences(
        pack_documents(odd, PACKING_VOCABULARY, 100), 7, 100
    )
    actual, doc_prefix = Counter(), []
    for _, n_tokens, packed_ids, boundaries in sequences_df.orderBy(
        "sequence_id"
    ).collect():
        ids = np.frombuffer(packed_ids, "<u4").tolist()
        assert ids[n_tokens:] == [7] * (
            100 - n_tokens if n_tokens.bit_count() > 1 else 0
        )
        for offset, length, doc_id, start in boundaries:
            doc_prefix = doc_prefix[:start] + ids[offset : offset + length]
            actual[doc_id, tuple(doc_prefix)] += 1
    expected = Counter(
        (i, tuple(reference_token_ids(PACKING_VOCABULARY, text)))
        for i, text, *_ in edge_case_records()
    )
    assert {key: actual[key] for key in expected} == expected
    total_tokens = sum(len(ids) * copies for (_, ids), copies in expected.items())
    assert (
        sum(n_tokens for (n_tokens,) in rows(sequences_df, "n_tokens")) == total_tokens
    )


@pytest.mark.parametrize(("words", "length"), [(3, 4), (4, 16)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, words, length):
    pieces_df = pack_documents(
        make_documents_df(spark, [(1, " a" * words)]), PACKING_VOCABULARY, 16
    )
    assert len(assemble_sequences(pieces_df, 0, 16).first().ids) == 4 * length


@given(
    st.lists(
        st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65535, 65536, 2**24])
    )
)
@settings(database=None)
def test_vbyte_round_trips_with_minimal_encoding(numbers):
    control, data = vbyte.encode(np.array(numbers, np.uint32))
    padded = numbers + [0] * (-len(numbers) % 4)
    assert vbyte.decode(control, data).tolist() == padded
    assert 4 * len(control) == len(padded)
    assert len(data) == sum(max(1, -(-number.bit_length() // 8)) for number in padded)


def test_sample_documents_round_trip_through_token_files(spark, sample_dir, tmp_path):
    docs = load_sample_documents(sample_dir)
    tokenized_docs = [
        reference_token_ids(EXPORT_VOCABULARY, doc["text"]) for doc in docs
    ]
    offsets = list(accumulate(map(len, tokenized_docs), initial=0))
    assert rows(exported_tokens(spark, sample_dir, str(tmp_path))) == [
        (doc["doc_id"], offset, len(ids), zlib.crc32(pack_ids(ids)))
        for doc, offset, ids in zip(docs, offsets, tokenized_docs)
    ]
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("shards/*"))
        < 1.7 * offsets[-1]
    )


def test_edge_case_documents_are_stored_in_doc_id_order(spark, odd, tmp_path):
    write_token_files(odd, EXPORT_VOCABULARY, str(tmp_path), shard_tokens=10_000)
    offsets, doc_ids, token_counts, packed_ids = zip(
        *rows(
            read_token_files(spark, str(tmp_path)), "start", "doc_id", "n_tokens", "ids"
        )
    )
    assert offsets == tuple(accumulate(token_counts[:-1], initial=0))
    assert list(doc_ids) == sorted(doc_ids[:-2]) + [None, None]
    expected = (
        (i, pack_ids(reference_token_ids(EXPORT_VOCABULARY, text)))
        for i, text, *_ in edge_case_records()
    )
    assert Counter(zip(doc_ids, packed_ids)) == Counter(expected)


def test_shards_in_same_task_are_written_to_separate_files(spark, tmp_path, two_tasks):
    records = [(i, random_text(i, 30)) for i in range(60)]
    write_token_files(
        make_documents_df(spark, records),
        EXPORT_VOCABULARY,
        str(tmp_path),
        shard_tokens=400,
    )
    stored_df = read_token_files(spark, str(tmp_path)).withColumn(
        "task", F.spark_partition_id()
    )
    _, doc_ids, packed_ids, partition_ids = zip(
        *rows(stored_df, "start", "doc_id", "ids", "task")
    )
    assert len(set(partition_ids)) == 2 < len(list(tmp_path.glob("shards/*")))
    assert list(zip(doc_ids, packed_ids)) == [
        (i, pack_ids(reference_token_ids(EXPORT_VOCABULARY, text)))
        for i, text in records
    ]


def test_token_store_rejects_overwrites_and_corrupt_shards(spark, tmp_path):
    docs_df = make_documents_df(spark, [(1, random_text(1, 50))])
    write_token_files(docs_df, EXPORT_VOCABULARY, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, EXPORT_VOCABULARY, str(tmp_path))
    (shard_file,) = tmp_path.glob("shards/*")
    # Deliberately corrupt the last two bytes of the shard.
    shard_file.write_bytes(shard_file.read_bytes()[:-2] + b"\xff\xff")
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_pieces_and_empty_token_store(spark, empty, tmp_path):
    assert rows(pack_documents(empty, PACKING_VOCABULARY)) == []
    write_token_files(empty, EXPORT_VOCABULARY, str(tmp_path))
    assert rows(read_token_files(spark, str(tmp_path))) == []
