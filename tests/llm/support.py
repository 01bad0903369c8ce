"""Helpers for building small test corpora. All texts here are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.corpus import SCHEMAS
from tests.support import make_df

SYLLABLES = ("ka", "lo", "mi", "ne", "pu", "ra", "si", "té", "vo", "zu", "an", "or")

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "a b before bucket component component_id content context copies count digest doc_key epoch "
    "fingerprint gram ids input_0 input_1 kept key label length metadata node offset part payload "
    "place range_no rejected_by runs score shard size spans start target text_key verdict weight"
).split()


def random_text(seed: int, num_words: int, syllables: Iterable[str] = SYLLABLES) -> str:
    """Generate random words with very few repeated n-grams."""
    rng = random.Random(seed)
    syllable_pool = list(syllables)
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, records: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from (id, text) or (id, text, lang, source) records."""
    with_defaults = ((*record, "en", "web")[:4] for record in records)
    with_lengths = [
        (*record, None if record[1] is None else len(record[1]))
        for record in with_defaults
    ]
    return make_df(spark, SCHEMAS["documents"], with_lengths).repartition(
        num_partitions
    )


def edge_case_records() -> list[tuple]:
    """Return records with nulls in every column, empty and long texts, and duplicate ids and rows."""
    return [
        (1, random_text(1, 80), "en", "web"),
        (1, random_text(1, 80), "en", "web"),
        (2, random_text(2, 90), "en", "web"),
        (2, random_text(3, 70), "de", "books"),
        (3, None, None, None),
        (4, "", "", ""),
        (5, " \t\n\x0b\x0c\r ", "en", "web"),
        (None, random_text(4, 60), "en", None),
        (None, None, None, None),
        (-(2**63), random_text(5, 60_000), "en", "books"),
        (2**63 - 1, "Ünï 😀 中文 x y \x00 ÀB <|endoftext|> it's", "de", "😀"),
        (6, "1234 5678 !!!", "en", "web"),
        (7, "word", "en", "web"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: F.lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def load_sample_documents(data_dir: str) -> list[dict]:
    """Load the documents in `data_dir`, sorted by ascending id."""
    return pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
