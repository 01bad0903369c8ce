"""Write WARC archives and read them in parallel, regardless of file size.

A compressed archive has no index, but each record is a separate gzip member, so files can be split
into byte ranges. Each task scans its range for the gzip magic bytes, validates each candidate by
decompressing it and parsing its WARC header, and reads the records that start within the range.
"""

import datetime as dt
import math
from collections.abc import Iterator, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.corpus import isolate_columns, utf8
from footfall.llm.tasks import create_file, map_tuples, open_file, task_count
from footfall.llm.warc_format import PAGE_ID_FIELD, ArchiveReader, encode_page_record
from footfall.operators.joins import join_skewed
from footfall.session import staged
from footfall.sinks.files import exists, qualify_path

MIN_REVISIT_BYTES = 100
FILE_BYTES = 1 << 30
RANGE_BYTES = 4 << 20

_MANIFEST_SCHEMA = "file string, length bigint"
_COLUMN_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "original_record_id": "warc-refers-to",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": PAGE_ID_FIELD.lower(),
}


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: dt.datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write one record per row (`page_id`, `url`, `html`) to new archives in a shared `output_dir`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is
    written as a response and the rest as revisit records. Records are dated `captured_at` (default:
    now). A manifest, committed last, lists the files written by successful tasks.

    Null html becomes an empty payload and a null URL becomes about:blank. Spaces and control
    characters in URLs are percent-encoded. A page without an id is never the target of a revisit.
    Duplicate rows each get a record of the same type. Other columns are ignored, and empty input
    produces no archive.
    """
    output_dir = qualify_path(pages.sparkSession, output_dir)
    date = f"{(captured_at or dt.datetime.now()).astimezone(dt.UTC):%Y-%m-%dT%H:%M:%SZ}"
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        utf8("html").alias("payload"),
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    originals = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    records = hashed_pages.join(
        staged(originals, "originals"), "digest", "left"
    ).select(
        "page_id",
        "url",
        "payload",
        F.nullif("original_id", "page_id").alias("original_id"),
    )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple[str, int]]:
        members = (encode_page_record(*row, date) for row in rows)
        for first_member in members:
            file_name, stream = create_file(f"{output_dir}/archives", ".warc.gz")
            with stream:
                bytes_written = 0
                for member in chain([first_member], members):
                    bytes_written += stream.write(member)
                    if bytes_written >= file_bytes:
                        break
            yield file_name, bytes_written

    map_tuples(records, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{output_dir}/manifest"
    )


def read_archives(
    spark: SparkSession,
    input_dir: str,
    range_bytes: int = RANGE_BYTES,
    keep_damaged: bool = False,
) -> DataFrame:
    """Read one row per record from the manifest's archives, or all `*.warc.gz` files without one.

    Returns `path`, `offset`, `record_type`, `record_id`, `original_record_id` (for revisits),
    `url`, `date`, `page_id` and the stored `payload`; missing fields are null. Corrupt data raises
    an error unless `keep_damaged` is set, which emits a "damaged" row at its start offset instead.
    """
    files = _list_archive_files(spark, qualify_path(spark, input_dir)).filter(
        "length > 0"
    )
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    num_tasks = task_count(spark, math.ceil(total_bytes / range_bytes))
    ranges = files.selectExpr(
        "path", f"explode(sequence(0L, length - 1, {range_bytes}L)) AS start"
    )

    def read_ranges(rows: Iterator[tuple]) -> Iterator[tuple]:
        for path, start in rows:
            with open_file(path) as file:
                for offset, record in ArchiveReader(file).records(
                    start, start + range_bytes
                ):
                    if not (record or keep_damaged):
                        raise ValueError(f"{path} is damaged at byte {offset}")
                    fields = record.fields if record else {"warc-type": "damaged"}
                    values = map(fields.get, _COLUMN_FIELDS.values())
                    yield path, offset, *values, record and record.payload()

    header_schema = ", ".join(f"{column} string" for column in _COLUMN_FIELDS)
    schema = f"path string, offset bigint, {header_schema}, payload binary"
    records = map_tuples(ranges.repartition(num_tasks), read_ranges, schema)
    return records.withColumn("page_id", F.col("page_id").try_cast("bigint"))


def resolve_revisits(
    records: DataFrame, inherited_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Copy `inherited_cols` and the page id (as `refers_to`) from each response to its revisits.

    These columns are null if the response is not in `records`. The input is scanned more than once.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = records.filter("record_type = 'response'").select(
        F.col("record_id").alias("wanted"),
        F.struct(*inherited_cols, F.col("page_id").alias("refers_to")).alias(
            "original"
        ),
    )
    revisits, input_cols = isolate_columns(
        records.filter(is_revisit).drop(*inherited_cols, "refers_to"),
        wanted=F.col("original_record_id"),
    )
    resolved = join_skewed(revisits, responses.distinct(), ["wanted"], "left")
    non_revisits = records.filter(~is_revisit).withColumn(
        "refers_to", F.lit(None).cast("bigint")
    )
    return non_revisits.unionByName(resolved.select(*input_cols, "original.*"))


def _list_archive_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the `path` and `length` of each archive in `input_dir`."""
    if exists(spark, f"{input_dir}/manifest"):
        manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{input_dir}/manifest")
        path = F.concat(F.lit(f"{input_dir}/archives/"), "file")
        return manifest.select(path.alias("path"), "length")
    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    return reader.format("binaryFile").load(input_dir).select("path", "length")
