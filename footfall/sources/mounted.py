"""List and read large numbers of small files on the executors, from a folder mounted on every node.

Spark's readers collect a folder's full listing on the driver for every scan, and spend more time
opening a small file than reading it. Here paths are rows, which Spark distributes across tasks.
The task functions are nested so that executors do not need this package installed.
"""

import errno
import os
import re
import zlib
from contextlib import suppress
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.operators.shaping import union_by_name
from footfall.session import create_small_df, staged
from footfall.sinks import files

_SCHEME = "file:"
_LISTING_SCHEMA = "file string, length bigint, changed_at bigint"
# Names that Spark's readers skip: hidden files, in-progress copies and undecodable names.
_IGNORED_NAME_PATTERN = re.compile(r"^\.|^_[^=]*\Z|\._COPYING_\Z|[\udc80-\udcff]")
_ARCHIVE_SUFFIX_PATTERN = re.compile(
    r"\.(gz|gzip|bz2|deflate|lz4|lzo|snappy|zst|zstd)\Z", re.IGNORECASE
)

# Input paths per listing task, then caps on the discovered paths it visits per input and in total.
_GIVEN_PATHS = 5_000
_FOUND_PER_PATH = 500
_FOUND_PER_TASK = 200_000
_FILES_PER_TASK = 20_000
_BATCH_ROWS, _BATCH_BYTES = 10_000, 8 << 20


def is_mounted(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` is a directory on the local file system rather than, say, HDFS."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    is_local_path = re.match(f"{_SCHEME}/[^/]", files.qualify_path(spark, folder))
    return bool(is_local_path) and file_system.isDirectory(hadoop_path)


def walk_files(spark: SparkSession, folder: str) -> DataFrame:
    """List a mounted folder like `list_files`, staged so that no process holds the full listing.

    Each task visits a bounded number of paths. Any further paths it finds are returned with a null
    `length` and redistributed in the next pass, so a skewed tree parallelizes like a balanced one.
    """
    root = files.qualify_path(spark, folder)
    max_per_path = _FOUND_PER_PATH
    max_per_task = _FOUND_PER_TASK
    arrow_schema = pa.schema(
        {"file": pa.string(), "length": pa.int64(), "changed_at": pa.int64()}
    )

    def walk(paths: list[str]):
        max_paths = len(paths) + min(len(paths) * max_per_path, max_per_task)
        for path in paths:
            try:
                try:
                    entries = os.scandir(path)
                except NotADirectoryError:
                    if (status := os.stat(path)).st_size:
                        yield _SCHEME + path, status.st_size, status.st_mtime_ns // 10**6 * 1000
                    continue
            except OSError as error:
                if error.errno in (errno.ENOENT, errno.ENOTDIR, errno.ELOOP):
                    continue
                raise
            for entry in (
                entry
                for entry in entries
                if not _IGNORED_NAME_PATTERN.search(entry.name)
            ):
                if len(paths) < max_paths:
                    paths.append(entry.path)
                else:
                    yield _SCHEME + entry.path, None, None

    def list_paths(batches):
        # Fail if this node lacks the mount; otherwise its share of the files would appear deleted.
        os.stat(root.removeprefix(_SCHEME))
        input_paths = (file for batch in batches for file in batch["file"].to_pylist())
        listing_rows = walk([file.removeprefix(_SCHEME) for file in input_paths])
        while rows := list(islice(listing_rows, _BATCH_ROWS)):
            yield pa.record_batch(list(zip(*rows)), arrow_schema)

    pending_df = create_small_df(spark, [{"file": root}], "file string")
    listings = []
    total_files = 0
    while True:
        listings.append(
            staged(pending_df.mapInArrow(list_paths, _LISTING_SCHEMA), "listing")
        )
        file_count, pending_count = (
            listings[-1].selectExpr("count(length)", "count_if(length IS NULL)").first()
        )
        total_files += file_count
        if not pending_count:
            return _repartition_by_file_count(
                union_by_name(listings).filter("length IS NOT NULL"),
                total_files // _FILES_PER_TASK,
            )
        pending_df = _repartition_by_file_count(
            listings[-1].filter("length IS NULL").select("file"),
            pending_count // _GIVEN_PATHS,
        )


def read_file_contents(listing: DataFrame) -> DataFrame:
    """Add the text of each mounted `file`, plain or gzipped, as `value`.

    A corrupt gzip file yields no row. `value` is null for files that need Spark's own reader:
    other compression formats, files with a checksum sidecar and files that cannot be opened.
    """

    def read_content(path: str) -> bytes | None:
        folder, name = os.path.split(path)
        is_gzipped = name.endswith(".gz")
        has_checksum = os.path.exists(f"{folder}/.{name}.crc")
        if has_checksum or (_ARCHIVE_SUFFIX_PATTERN.search(name) and not is_gzipped):
            return None
        try:
            with open(path, "rb", buffering=0) as stream:
                content = stream.read()
        except OSError:
            return None
        if not is_gzipped:
            return content
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        decompressed = decompressor.decompress(content)
        if not decompressor.eof:
            raise zlib.error("cut off")
        return None if decompressor.unused_data else decompressed

    def read_paths(batches):
        for batch in batches:
            values, buffered_bytes = {}, 0
            for position, file in enumerate(batch["file"].to_pylist()):
                with suppress(zlib.error):
                    values[position] = read_content(file.removeprefix(_SCHEME))
                    buffered_bytes += len(values[position] or b"")
                if values and (
                    buffered_bytes >= _BATCH_BYTES or position == len(batch) - 1
                ):
                    contents = pa.array(list(values.values()), pa.binary())
                    yield batch.take(list(values)).append_column("value", contents)
                    values, buffered_bytes = {}, 0

    repartitioned_df = _repartition_by_file_count(
        listing, listing.count() // _FILES_PER_TASK
    )
    contents_df = repartitioned_df.mapInArrow(
        read_paths, StructType([*listing.schema]).add("value", "binary")
    )
    return contents_df.withColumn("value", F.col("value").cast("string"))


def _repartition_by_file_count(paths_df: DataFrame, num_full_tasks: int) -> DataFrame:
    """Repartition by file count, as paths compress too well for byte size to reflect the work."""
    parallelism = paths_df.sparkSession.sparkContext.defaultParallelism
    return paths_df.repartition(max(parallelism, num_full_tasks + 1), "file")
