"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Its output is
checkpointed to shared storage and read back, so losing an executor recomputes at most the current
stage. All stages except the last return the `documents` columns and drop any others. Every stage
accepts empty input.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.jobs import PACKING_VOCABULARY, training_mix
from footfall.llm.mixing import mix_documents
from footfall.llm.near_duplicates import drop_near_duplicates
from footfall.llm.packing import pack_documents
from footfall.llm.quality_rules import filter_by_quality
from footfall.llm.repeats import cut_repeated_passages
from footfall.llm.stages import run_stages
from footfall.session import build_session, new_scratch_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_quality(docs.select(*DOCUMENT_COLUMNS))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of documents with at least 80% 5-word shingle similarity.

    Duplicate rows are reduced to one. Documents with no words or a null id are not clustered.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all text covered by repeated 200-byte substrings and recompute `n_chars`.

    A document is dropped only if all of its text is removed, which can happen with duplicate rows.
    Documents with null text are kept.
    """
    deduplicated_df = cut_repeated_passages(
        docs.select(*DOCUMENT_COLUMNS).drop("n_chars")
    )
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Copies keep the original id.

    Null and empty texts count as zero words and are upsampled like any other document. A null
    source is treated as a separate source.
    """
    return mix_documents(docs.select(*DOCUMENT_COLUMNS), training_mix())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the token ids of all rows, including copies, into chunks of 1,024-token sequences.

    Null or empty text produces a single chunk containing only the end-of-document token id.
    """
    return pack_documents(docs, PACKING_VOCABULARY).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing outputs to a scratch path."""
    return run_stages(spark, sf_dir, STAGES, new_scratch_path(spark, "pipeline"))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline into a persistent output directory, resuming any interrupted run there."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of every stage"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    run_stages(build_session(), args.data, STAGES, args.output)


if __name__ == "__main__":
    main()
