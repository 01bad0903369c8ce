"""Tests for the prefix trie against brute-force prefix enumeration. All chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from footfall.llm.corpus import SCHEMAS
from footfall.llm.jobs import conversation_prefixes
from footfall.llm.prefix_trie import (
    BLOCK_TURNS,
    build_prefix_trie,
    drop_contained_conversations,
    with_terminal_id_digests,
    with_first_use_flag,
    with_last_turns,
)
from tests.support import assert_same_rows, make_df, rows


def brute_force_trie(conversations: dict[int, list[tuple[str, str]]]):
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    for prefix, ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        terminal_ids = [
            str(member_id)
            for member_id in ids
            if len(conversations[member_id]) == len(prefix)
        ]
        yield (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(ids),
            len(terminal_ids),
            len(children[prefix]),
            sum(not children[node] for node in subtree),
            sum(
                (len(ids_by_prefix[node]) - 1) * len(node[-1][1].encode())
                for node in subtree
                if node
            ),
            sha256(",".join(terminal_ids).encode()).hexdigest(),
        )


def table(spark, records):
    conflicting_columns = dict.fromkeys(
        ["depth", "step", "steps", "key", "size", "turns"], F.lit("mine")
    )
    return (
        make_df(spark, SCHEMAS["conversations"], records)
        .withColumns(conflicting_columns)
        .repartition(3)
    )


def make_trie(spark, conversations, block_turns=BLOCK_TURNS):
    records = [
        (c, n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    conv_ids_df = make_df(spark, "conv_id long", zip(conversations))
    return build_prefix_trie(table(spark, records), conv_ids_df, block_turns)


@pytest.mark.parametrize("block_turns", [40, BLOCK_TURNS])
def test_highly_branched_trie_is_independent_of_block_size(spark, block_turns):
    rng = random.Random(0)
    turns = [("user", "hé"), ("bot", "hé"), ("user", ""), ("us", "er")]
    conversations = {
        conv_id: rng.choices(turns, [6, 2, 1, 1], k=rng.randint(0, 7))
        for conv_id in rng.sample(range(-900, 900), 500)
    }
    trie = make_trie(spark, conversations, block_turns)
    assert_same_rows(with_terminal_id_digests(trie), brute_force_trie(conversations))
    lengths = sorted((conv_id, len(turns)) for conv_id, turns in conversations.items())
    assert rows(trie.endings, "member_id", "depth") == lengths


def test_handles_many_duplicates_and_nested_prefixes(spark):
    turns = [("user", f"turn {n}") for n in range(40)]
    conversations = {n * 10**14: turns[:2] for n in range(1, 3000)}
    conversations |= {n: turns[:n] for n in range(41)}
    trie = make_trie(spark, conversations, block_turns=100)
    assert_same_rows(with_terminal_id_digests(trie), brute_force_trie(conversations))


def test_drops_contained_conversations_and_flags_first_use_of_each_prefix(spark):
    rng = random.Random(2)
    texts = {
        n: "".join(rng.choices("ab-", k=rng.randint(1, 5))) for n in range(-60, 60)
    }
    records = [
        (n, turn or None, None, None if text == "-" else text)
        for n, letters in texts.items()
        for turn, text in enumerate(letters)
    ]
    turns_df = table(spark, [*records, (None, 0, "user", "lost")])

    def find_ids_with_prefix(prefix):
        return [n for n, letters in texts.items() if letters.startswith(prefix)]

    def is_contained(conv_id):
        return any(
            other_id < conv_id or texts[other_id] != texts[conv_id]
            for other_id in find_ids_with_prefix(texts[conv_id])
        )

    passthrough_values = 6 * ("mine",)
    expected_deduped = [
        (*record, *passthrough_values)
        for record in records
        if not is_contained(record[0])
    ]
    assert_same_rows(drop_contained_conversations(turns_df), expected_deduped)
    expected_flagged = (
        (
            n,
            turn,
            *rest,
            *passthrough_values,
            find_ids_with_prefix(texts[n][: (turn or 0) + 1])[0] == n,
        )
        for n, turn, *rest in records
    )
    assert_same_rows(
        with_first_use_flag(turns_df.withColumn("first_use", F.lit("mine"))),
        expected_flagged,
    )
    assert (
        rows(with_first_use_flag(drop_contained_conversations(table(spark, [])))) == []
    )


def test_handles_very_long_conversations(spark):
    turns_df = spark.range(60_000).selectExpr(
        "id % 2 conv_id", "id turn", "'' role", "'abc' text"
    )
    nodes_df = build_prefix_trie(turns_df, block_turns=100).nodes
    assert nodes_df.count() == 30_001
    assert rows(nodes_df.filter("depth = 0")) == [(0, 0, None, 2, 0, 1, 1, 90_000)]


def test_edge_case_rows_match_brute_force(spark):
    long_text = "é" * 2_000_000
    min_id = -(2**63)
    max_id = 2**63 - 1
    records = [
        (min_id, 5, "user", long_text),
        (min_id, None, None, None),
        (None, 0, "user", "lost"),
    ]
    records += [
        (max_id, -1, "", ""),
        (max_id, 7, "user", long_text),
        (max_id, 7, "user", long_text),
    ]
    expected = {
        min_id: [("", ""), ("user", long_text)],
        max_id: [("", ""), *2 * [("user", long_text)]],
    }
    trie = build_prefix_trie(table(spark, records))
    assert_same_rows(with_terminal_id_digests(trie), brute_force_trie(expected))


def test_turn_ties_are_broken_consistently_across_conversations(spark):
    turns_df = table(
        spark,
        [(1, 0, "a", "x"), (1, 0, "a", "yy"), (2, 3, "a", "yy"), (2, 3, "a", "x")],
    )
    nodes_df = with_last_turns(build_prefix_trie(turns_df).nodes, turns_df)
    assert rows(nodes_df, "depth", "n_convs") == [(0, 2), (1, 2), (2, 2)]
    ((saved_bytes, text),) = rows(nodes_df.filter("depth = 2"), "saved_bytes", "text")
    assert saved_bytes == len(text)


def test_empty_input_has_no_nodes_and_empty_conversations_have_only_root(spark):
    assert rows(with_terminal_id_digests(build_prefix_trie(table(spark, [])))) == []
    empty_conversations = {3: [], 12: []}
    assert_same_rows(
        with_terminal_id_digests(make_trie(spark, empty_conversations)),
        brute_force_trie(empty_conversations),
    )


def test_sample_conversations_match_brute_force(spark, sample_dir):
    conversations = defaultdict(list)
    for row in (
        pq.read_table(f"{sample_dir}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    expected = (
        (conv_id, depth, *counts, *[(None, None), *conversations[conv_id]][depth])
        for conv_id, depth, *counts, _ in brute_force_trie(conversations)
    )
    assert_same_rows(conversation_prefixes(spark, sample_dir), expected)
