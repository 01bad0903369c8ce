"""Running numpy and Arrow code inside Spark's tasks."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import footfall
from footfall.session import new_scratch_path
from footfall.sinks.files import qualify_path, write_bytes

Item = TypeVar("Item")

# Enough for several waves on a large cluster, and few enough for Spark to track their shuffle.
MAX_TASKS = 1 << 16
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_OVERHEAD = 256

_initialized_contexts = weakref.WeakSet()


def _configure_session(spark: SparkSession) -> None:
    """Let the executors import this package, and keep their batches of long texts small.

    A batch size that the session has already chosen stays.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))
    if spark.sparkContext in _initialized_contexts:
        return
    package = Path(footfall.__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as modules:
        for module in package.rglob("*.py"):
            modules.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = qualify_path(spark, new_scratch_path(spark, "footfall") + ".zip")
    write_bytes(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(path)
    _initialized_contexts.add(spark.sparkContext)


def batch_udf(function: Callable[..., pa.Array], result: str) -> Callable[..., Column]:
    """A column function that maps Arrow arrays to one of the DDL type `result`."""
    _configure_session(SparkSession.active())

    def apply(*columns):
        return function(*columns)

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, result)


def row_udf(function: Callable, result: str) -> Callable[..., Column]:
    """A column function that maps the values of a row to one of the DDL type `result`."""
    arrow_type = to_arrow_type(DataType.fromDDL(result))

    def apply(*columns):
        return pa.array(
            map(function, *(column.to_pylist() for column in columns)), arrow_type
        )

    apply.__name__ = function.__name__
    return batch_udf(apply, result)


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Turn each partition's Arrow batches into others with the DDL `schema`."""
    _configure_session(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def map_tuples(
    rows: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Turn each partition's stream of tuples into another. Both travel in Arrow batches."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def size(row: tuple) -> int:
        return _ROW_OVERHEAD + sum(
            len(value) for value in row if isinstance(value, bytes)
        )

    def apply(batches):
        tuples = (row for batch in batches for row in iter_batch_rows(batch))
        for chunk in chunk_by_size(function(tuples), size, BATCH_BYTES):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], arrow_schema
            )

    apply.__name__ = function.__name__
    return map_batches(rows, apply, schema)


def task_count(spark: SparkSession, units: int) -> int:
    """A task for each of these `units` of work and for each core, up to `MAX_TASKS`."""
    return min(max(units, spark.sparkContext.defaultParallelism), MAX_TASKS)


def repartition_by_shard(
    rows: DataFrame, shards: int, *order: str | Column
) -> DataFrame:
    """`rows` dealt evenly to tasks by their `shard`, a number below `shards`, each in `order`.

    A task that gets several shards meets them one after the other. Shards can thus keep a size
    that fits in memory, however many of them a corpus needs.
    """
    tasks = task_count(rows.sparkSession, shards)
    return rows.repartitionById(tasks, F.col("shard") % tasks).sortWithinPartitions(
        "shard", *order
    )


def iter_batch_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The rows of an Arrow batch."""
    return zip(*(column.to_pylist() for column in batch.columns))


def chunk_by_size(
    items: Iterable[Item], size: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Consecutive lists of `items`, each closed as soon as their sizes add up to `limit`."""
    chunk, total = [], 0
    for item in items:
        chunk.append(item)
        total += size(item)
        if total >= limit:
            yield chunk
            chunk, total = [], 0
    if chunk:
        yield chunk


def concat_with_offsets(texts: list[bytes]) -> tuple[bytes, np.ndarray]:
    """`texts` end to end, and their bounds: where each starts, then where the last one ends."""
    return b"".join(texts), np.cumsum([0, *map(len, texts)])


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit values in which every bit depends on every other."""
    # The shifts and multipliers of the SplitMix64 generator.
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def open_file(path: str) -> pa.NativeFile:
    """Open a file of shared storage for random access."""
    file_system, location = _resolve_file_system(path)
    return file_system.open_input_file(location)


def create_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """The name and stream of a new file in shared storage.

    Every attempt of a task gets a name of its own, so attempts never write over each other. Only
    the names that a successful task returns may be trusted.
    """
    file_system, location = _resolve_file_system(folder)
    file_system.create_dir(location)
    name = f"{uuid.uuid4().hex}{suffix}"
    return name, file_system.open_output_stream(f"{location}/{name}", compression=None)
