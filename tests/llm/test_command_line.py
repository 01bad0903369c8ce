"""Tests for the corpus job CLI."""

import pytest

from footfall.llm.__main__ import main
from footfall.llm.warc import read_archives
from tests.llm.support import load_sample_documents


def test_job_writes_output(spark, sample_dir, tmp_path):
    main(f"document_fingerprints --data {sample_dir} --output {tmp_path}/out".split())
    fingerprints = (
        spark.read.parquet(f"{tmp_path}/out").select("fingerprint").distinct()
    )
    assert fingerprints.count() == len(
        {doc["text"] for doc in load_sample_documents(sample_dir)}
    )


def test_files_option_sets_directory_for_supported_jobs_only(
    spark, sample_dir, tmp_path
):
    options = (
        f"--data {sample_dir} --output {tmp_path}/out --files {tmp_path}/files".split()
    )
    with pytest.raises(SystemExit):
        main(["source_mix", *options])
    main(["archived_pages", *options])
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert read_archives(spark, f"{tmp_path}/files").count() == output_df.count() > 0
