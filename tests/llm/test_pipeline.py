"""Tests for the pipeline stages on synthetic documents, edge-case rows and empty input."""

from collections import Counter

import corpus_pipeline
from footfall.session import staged
from footfall.sources.tables import Inputs
from tests.llm.support import make_documents_df, replace_random_words, random_text
from tests.support import list_data_files, rows


def test_each_stage_handles_its_cases_and_preserves_clean_documents(spark):
    passage = random_text(99, 60)
    clean = {i: random_text(i, 200) for i in range(20)}
    # Synthetic low-quality documents, duplicates and documents that share a passage.
    low_quality = {
        20: "too short",
        21: random_text(21, 80).replace(" ", "### "),
        22: None,
    }
    duplicates = {30: clean[0], 31: replace_random_words(clean[1], 1, 2)}
    overlapping = {
        40: f"{random_text(40, 70)}<{passage}>",
        41: f"({passage}){random_text(41, 70)}",
    }
    trimmed = {i: text.replace(passage, "") for i, text in overlapping.items()}
    texts = clean | low_quality | duplicates | overlapping
    docs_df = make_documents_df(
        spark, [(i, text, "en", "ab"[i % 2]) for i, text in texts.items()]
    )

    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = staged(stage(spark, docs_df, ""), name)
        stage_outputs.append(docs_df)
    filtered_df, deduped_df, trimmed_df, mixed_df, packed_df = stage_outputs
    assert all(
        df.dtypes == filtered_df.dtypes for df in (deduped_df, trimmed_df, mixed_df)
    )
    assert dict(rows(filtered_df, "doc_id", "text")) == clean | duplicates | overlapping
    assert dict(rows(deduped_df, "doc_id", "text")) == clean | overlapping
    assert rows(trimmed_df, "doc_id", "text", "n_chars") == [
        (i, text, len(text)) for i, text in (clean | trimmed).items()
    ]
    copy_counts = Counter(doc_id for (doc_id,) in rows(mixed_df, "doc_id"))
    assert all(copy_counts[i] == 2 for i in clean | trimmed if i % 2 == 0)
    assert 10 <= sum(count for i, count in copy_counts.items() if i % 2) <= 12
    assert (
        Counter(doc_id for (doc_id,) in rows(packed_df.filter("start = 0"), "doc_id"))
        == copy_counts
    )


def test_every_stage_handles_edge_case_rows(spark, odd):
    *stage_outputs, packed_df = (
        stage(spark, odd, "") for _, stage in corpus_pipeline.STAGES
    )
    assert all(
        tuple(df.columns) == corpus_pipeline.DOCUMENT_COLUMNS for df in stage_outputs
    )
    assert [len(rows(df)) for df in stage_outputs[:3]] == [6, 12, 11]
    assert set(rows(stage_outputs[3])) <= set(
        rows(odd, *corpus_pipeline.DOCUMENT_COLUMNS)
    )
    assert rows(packed_df.filter("start = 0"), "doc_id") == rows(odd, "doc_id")


def test_empty_input_returns_no_rows(spark, empty):
    assert rows(corpus_pipeline.run(spark, Inputs("", {"documents": empty}))) == []


def test_cli_writes_every_stage_and_rerun_is_a_no_op(spark, sample_dir, tmp_path):
    argv = f"--data {sample_dir} --output {tmp_path}".split()
    corpus_pipeline.main(argv)
    written_files = list_data_files(tmp_path)
    corpus_pipeline.main(argv)
    assert list_data_files(tmp_path) == written_files

    filtered_ids, deduped_ids, trimmed_ids, mixed_ids, packed_ids = (
        set(rows(spark.read.parquet(str(stage_dir)), "doc_id"))
        for stage_dir in sorted(tmp_path.glob("[1-5]-*"))
    )
    assert filtered_ids > deduped_ids >= trimmed_ids >= mixed_ids == packed_ids > set()
