"""List the files in a landing folder and read a subset of them."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.operators.ranking import number_rows
from footfall.session import session_option

# Files are read by explicit path, so this caps the number of paths held on the driver at once.
FILES_AT_ONCE = 20_000

# Placeholder for an empty value in a partition folder name.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_IGNORE_LOCALITY_SETTING = "spark.sql.sources.ignoreDataLocality"
_WILDCARD_PATTERN = re.compile(r"[\\*?\[\]{}]")


@contextmanager
def small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune scans for small files: pack hundreds per task and ignore data locality."""
    with session_option(spark, _OPEN_COST_SETTING, "32k"), session_option(
        spark, _IGNORE_LOCALITY_SETTING, "true"
    ):
        yield


def collect_paths_within_limit(
    listing: DataFrame, path_column: str = "file"
) -> list[str] | None:
    """Collect the paths in `path_column`, or return None if there are more than `FILES_AT_ONCE`."""
    paths = (
        listing.select(path_column)
        .limit(FILES_AT_ONCE + 1)
        .toArrow()[path_column]
        .to_pylist()
    )
    return paths if len(paths) <= FILES_AT_ONCE else None


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    file_format: str,
    schema: StructType | str | None = None,
    **options,
) -> DataFrame:
    """Read the given files or folders, treating the paths as literals rather than globs."""
    escaped_paths = [_WILDCARD_PATTERN.sub(r"\\\g<0>", path) for path in paths]
    # List the paths in a single wave of tasks rather than with one task per path.
    with session_option(
        spark, _LISTING_PARALLELISM_SETTING, spark.sparkContext.defaultParallelism
    ):
        return spark.read.load(escaped_paths, file_format, schema, **options)


def list_files(spark: SparkSession, *folders: str, **options) -> DataFrame:
    """Recursively list each `file` with its `length` and `changed_at`, without opening it.

    Like all of Spark's readers, this skips empty files and names that begin with ``_`` or ``.``.
    """
    listing = read_files(
        spark, folders, "binaryFile", recursiveFileLookup=True, **options
    )
    changed_at = F.unix_micros("modificationTime").alias("changed_at")
    return listing.select(source_file(), "length", changed_at)


def iter_file_batches(
    listing: DataFrame, path_column: str = "file"
) -> Iterator[pa.Table]:
    """Yield a snapshot of the listing in batches of at most `FILES_AT_ONCE` rows.

    Batches are ordered by `path_column`, so with date-partitioned folders each batch spans only a
    few days. An empty listing yields one empty batch.
    """
    if len(first_batch := listing.limit(FILES_AT_ONCE + 1).toArrow()) <= FILES_AT_ONCE:
        yield first_batch
        return
    numbered_df = number_rows(listing, [path_column])
    for start in range(0, numbered_df.count(), FILES_AT_ONCE):
        batch = numbered_df.filter(
            F.col("row_no").between(start, start + FILES_AT_ONCE - 1)
        )
        yield batch.drop("row_no").toArrow()


def source_file() -> Column:
    """Return the path of each row's source file as a `file` column."""
    return percent_decode(F.col("_metadata.file_path")).alias("file")


def percent_decode(encoded: Column) -> Column:
    """Percent-decode a path or folder name, returning null if the encoding is malformed."""
    return F.try_url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
