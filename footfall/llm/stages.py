"""Run corpus stages in sequence, checkpointing each result so that an interrupted run can resume.

Every attempt at a stage writes to a new directory. Once the write completes, a marker file records
that directory and the version of its input. Later runs skip the stage if its input is unchanged.
"""

import json
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.corpus import BULK_WRITE_OPTIONS, read_corpus
from footfall.session import temporary_stages
from footfall.sinks.files import exists
from footfall.sinks.notes import read_note, write_note
from footfall.sources.tables import DataDir, Inputs

Stage = Callable[[SparkSession, DataFrame, DataDir], DataFrame]

_log = logging.getLogger(__name__)


def run_stages(
    spark: SparkSession,
    data_dir: DataDir,
    stages: Sequence[tuple[str, Stage]],
    checkpoint_dir: str,
) -> DataFrame:
    """Run the named `stages` on `documents`, saving each result in the shared `checkpoint_dir`.

    Stages completed by a previous run are skipped. If an input file or a stage's name has changed,
    or a stage's output is missing, the pipeline reruns from that point. Changing a stage's settings
    therefore requires a new name or `checkpoint_dir`. Documents passed as a DataFrame are always
    treated as changed. A stage's temporary data is deleted as soon as the stage finishes.
    """
    docs_df = read_corpus(spark, data_dir)
    input_version = _input_fingerprint(spark, data_dir)
    for stage_number, (name, stage) in enumerate(stages, 1):
        marker_path = f"{checkpoint_dir}/_{stage_number}-{name}"
        output_name = json.loads(read_note(spark, marker_path) or "{}").get(
            input_version
        )
        if not (output_name and exists(spark, f"{checkpoint_dir}/{output_name}")):
            output_name = f"{stage_number}-{name}-{uuid.uuid4().hex}"
            with temporary_stages(spark):
                writer = stage(spark, docs_df, data_dir).write.options(
                    **BULK_WRITE_OPTIONS
                )
                writer.parquet(f"{checkpoint_dir}/{output_name}")
            write_note(spark, marker_path, json.dumps({input_version: output_name}))
        docs_df = spark.read.parquet(f"{checkpoint_dir}/{output_name}")
        input_version = output_name
        _log.info("%s is done: %s/%s", name, checkpoint_dir, output_name)
    return docs_df


def _input_fingerprint(spark: SparkSession, data_dir: DataDir) -> str:
    """Return a hash of the paths, sizes and modification times of the document files."""
    location = Inputs.of(data_dir).location("documents")
    if isinstance(location, DataFrame):
        return uuid.uuid4().hex
    files_df = spark.read.load(location, "binaryFile", recursiveFileLookup=True)
    return str(
        files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
    )
