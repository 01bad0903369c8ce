"""Spark session setup, scratch space management and DataFrame utilities."""

import json
import re
import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.sinks.files import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to sort-merge when every partition of one side fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Report rows compress well, so even a partition under a megabyte justifies its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Keep streaming state off-heap and checkpoint only the changelog for each micro-batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every Column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark sizes partitions by compressed bytes, but rows take about ten times that space when sorted.
_TARGET_PARTITION_BYTES = 16 << 20
_PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_overrides_lock = threading.Lock()
_scoped_staging_paths: ContextVar[list[str] | None] = ContextVar(
    "own_stages", default=None
)


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("footfall")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(options or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory, which survives executor loss."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/footfall/{label}-{uuid.uuid4().hex}"


def staged(
    rows: DataFrame, label: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize `rows` as Parquet in scratch space, using writer `options`, and read them back.

    This truncates the lineage, keeps nondeterministic values stable across retries and gives the
    optimizer accurate size statistics. The directory is only deleted if written within
    `temporary_stages`.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.options(**(options or {})).parquet(path)
    if (staging_paths := _scoped_staging_paths.get()) is not None:
        staging_paths.append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that `staged` created in this block and thread.

    The block must write its results elsewhere, because DataFrames built on the staged data become
    invalid on exit. Other data in scratch space is unaffected.
    """
    staging_paths: list[str] = []
    token = _scoped_staging_paths.set(staging_paths)
    try:
        yield
    finally:
        _scoped_staging_paths.reset(token)
        for path in staging_paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


@contextmanager
def session_option(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Override a Spark SQL config for the duration of the block.

    If blocks overlap, as with streams sharing a session, the last to exit restores the original.
    """
    key = (spark, name)
    with _overrides_lock:
        ref_count, original = _overrides.get(key) or (0, spark.conf.get(name, None))
        _overrides[key] = (ref_count + 1, original)
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        with _overrides_lock:
            ref_count, original = _overrides.pop(key)
            if ref_count > 1:
                _overrides[key] = (ref_count - 1, original)
            elif original is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original)


@contextmanager
def bounded_tasks(spark: SparkSession) -> Iterator[None]:
    """Cap partition sizes for tasks that hold all their rows in memory. Lower settings are kept."""
    with ExitStack() as stack:
        for name in _PARTITION_SIZE_SETTINGS:
            size = _parse_bytes(
                spark.conf.get(name, None) or str(_TARGET_PARTITION_BYTES)
            )
            stack.enter_context(
                session_option(spark, name, min(size, _TARGET_PARTITION_BYTES))
            )
        yield


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a block that runs multiple actions on them."""
    if rows.is_cached:
        yield rows
        return
    aqe_cache_setting = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    with session_option(rows.sparkSession, aqe_cache_setting, "true"):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def literal_records(records: Iterable[Mapping], schema: str) -> Column:
    """Build a literal array of structs. `schema` is DDL such as ``"name string, day date"``."""
    return F.from_json(
        F.lit(json.dumps(list(records), default=str)), f"array<struct<{schema}>>"
    )


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few metadata records, without Python workers."""
    return spark.range(1, numPartitions=1).select(
        F.inline(literal_records(records, schema))
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )
