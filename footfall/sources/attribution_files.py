"""Read the attribution feeds as the service delivers them: CSV files with a header.

The landing layout is ``app=<app>/sandbox=<flag>/feed=<feed>/landed_on=<day>/<any name>``. Columns
are resolved from each file's own header, so they can be in any order and extra ones are ignored.
Quoted fields may contain line breaks, so each file is streamed by a single task. Compressed files
are first checked for corruption, in bounded memory, so that a truncated file yields no records.
"""

from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.parsing import parse_date
from footfall.operators.shaping import union_by_name
from footfall.session import create_empty_df, staged
from footfall.sinks import files
from footfall.sources.attribution_feed import (
    CSV_OPTIONS,
    FEEDS,
    TRACKER_COLUMNS,
    TYPED_VALUES_SCHEMA,
)
from footfall.sources.landing import (
    HIVE_DEFAULT_PARTITION,
    list_files,
    read_files,
    source_file,
    percent_decode,
)

_FILE_METADATA_SCHEMA = (
    "file string, app string, sandbox boolean, feed string, landed_on date"
)
TYPED_RECORD_SCHEMA = (
    f"{_FILE_METADATA_SCHEMA}, record_no bigint, {TYPED_VALUES_SCHEMA}"
)
INVALID_RECORD_SCHEMA = f"{_FILE_METADATA_SCHEMA}, record string, defect string"

_PARTITION_PATH_PATTERN = (
    "/app=([^/]*)/sandbox=(true|false)/feed=([^/]*)/landed_on=([^/]*)/[^/]+$"
)
_COMPRESSED_SUFFIXES = (".gz", ".bz2", ".zst")
_SMALL_ARCHIVE_BYTES = 1 << 18
_DEFAULT_MAX_COLUMNS = 20_480
_RAW_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def list_feed_files(
    spark: SparkSession,
    landing_dir: str,
    app: str | None = None,
    sandbox: bool | None = None,
) -> DataFrame:
    """Run `list_files` for all apps or a single app, listing only the matching partitions."""
    if app is None and sandbox is None:
        return list_files(spark, landing_dir)
    sandbox_suffix = "" if sandbox is None else f"/sandbox={str(sandbox).lower()}"
    folders = [
        f"{landing_dir.rstrip('/')}/{name}{sandbox_suffix}"
        for name in files.list_directory(spark, landing_dir)
        if app is None or unquote(name) == f"app={app or HIVE_DEFAULT_PARTITION}"
    ]
    if not (folders := [folder for folder in folders if files.exists(spark, folder)]):
        raise ValueError(
            f"{landing_dir} has no folder of app {app!r} (sandbox: {sandbox})"
        )
    return list_files(spark, *folders)


def parse_partition_columns() -> dict[str, Column]:
    """Parse `app`, `sandbox`, `feed` and `landed_on` from the path in the `file` column."""
    app, sandbox, feed, day = (
        F.regexp_extract("file", _PARTITION_PATH_PATTERN, group)
        for group in (1, 2, 3, 4)
    )
    return {
        "app": F.when(app == HIVE_DEFAULT_PARTITION, "").otherwise(
            F.coalesce(percent_decode(app), app)
        ),
        "sandbox": sandbox == "true",
        "feed": feed,
        "landed_on": parse_date(day),
    }


def read_records(listing: DataFrame) -> DataFrame:
    """Read the records of a bounded number of files, with a `defect` that is null for valid ones.

    Valid records follow `TYPED_RECORD_SCHEMA` and are numbered within their file; invalid ones
    follow `INVALID_RECORD_SCHEMA`. A file that fails validation yields a single invalid row.
    """
    files_df = listing.select("file", "length").withColumns(parse_partition_columns())
    headers = staged(_with_headers(files_df).drop("length"), "headers")
    valid_files = headers.filter("defect IS NULL")
    width_groups = (
        valid_files.groupBy(F.size("names"))
        .agg(F.collect_list("file"), F.max("longest"))
        .collect()
    )
    record_dfs = (_read_records_by_width(valid_files, *group) for group in width_groups)
    empty_df = create_empty_df(
        listing.sparkSession, StructType.fromDDL(TYPED_RECORD_SCHEMA)
    )
    invalid_files = headers.filter("defect IS NOT NULL").withColumnRenamed(
        "header", "record"
    )
    return union_by_name(
        [empty_df, *record_dfs, invalid_files.drop("names", "longest")]
    )


def _with_headers(files_df: DataFrame) -> DataFrame:
    """Add each file's `header`, column `names`, `longest` line length and `defect`."""
    spark = files_df.sparkSession
    has_valid_path = F.col("landed_on").isNotNull()
    is_known_feed = F.col("feed").isin(*FEEDS)
    file_sizes = dict(
        files_df.filter(has_valid_path & is_known_feed)
        .select("file", "length")
        .collect()
    )
    truncated_paths = _find_truncated_archives(spark, file_sizes)
    # Keep the text of candidate headers only, so all other lines collapse in map-side aggregation.
    lines = read_files(spark, sorted(set(file_sizes) - truncated_paths), "text").select(
        source_file(),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.when(F.col("value").rlike("date|tracker_token"), F.col("value")).alias(
            "header"
        ),
        F.octet_length("value").alias("length"),
    )
    headers = (
        lines.filter("length > 0")
        .groupBy("file", "block", "header")
        .agg(F.min("position").alias("position"), F.max("length").alias("length"))
        .groupBy("file")
        .agg(
            F.expr("min_by(header, (block, position)) header"),
            F.expr("max(length) longest"),
        )
    )
    names = F.transform(
        F.split(F.nvl("header", F.lit("")), ","), lambda n: F.btrim(n, F.lit(' "'))
    )
    required_columns = (
        F.when(F.col("feed") == feed, F.lit(["date", *TRACKER_COLUMNS, *measures]))
        for feed, measures in FEEDS.items()
    )
    missing_columns = F.array_join(
        F.array_except(F.coalesce(*required_columns), names), ", "
    )
    defect = (
        F.when(~has_valid_path, "not in the folder of a feed and day")
        .when(~is_known_feed, "unknown feed")
        .when(F.col("file").isin(list(truncated_paths)), "cut off or unreadable")
        .when(missing_columns != "", F.concat(F.lit("header lacks "), missing_columns))
    )
    return files_df.join(headers, "file", "left").withColumns(
        {"names": names, "defect": defect}
    )


def _find_truncated_archives(
    spark: SparkSession, file_sizes: dict[str, int]
) -> set[str]:
    """Return the compressed files in `file_sizes` that cannot be read to the end.

    Small archives are read with `wholetext`, which yields no row for a corrupt file. That takes one
    job, however many are corrupt. Larger archives may not fit in memory, so they are streamed.
    """
    archives = {path for path in file_sizes if path.endswith(_COMPRESSED_SUFFIXES)}
    small_archives = {
        path for path in archives if file_sizes[path] <= _SMALL_ARCHIVE_BYTES
    }
    truncated_paths = _find_unreadable_files(spark, sorted(archives - small_archives))
    if small_archives:
        readable_df = read_files(
            spark,
            sorted(small_archives),
            "text",
            wholetext=True,
            ignoreCorruptFiles=True,
        )
        truncated_paths |= small_archives.difference(
            path for (path,) in readable_df.select(source_file()).collect()
        )
    return truncated_paths


def _find_unreadable_files(spark: SparkSession, paths: list[str]) -> set[str]:
    """Find the files that fail a text scan by recursively bisecting any list that fails."""
    try:
        if paths:
            read_files(spark, paths, "text", ignoreCorruptFiles=False).count()
        return set()
    except Py4JJavaError as error:
        if "FAILED_READ_FILE" not in error.java_exception.toString():
            raise
    if len(paths) == 1:
        return set(paths)
    return _find_unreadable_files(spark, paths[::2]) | _find_unreadable_files(
        spark, paths[1::2]
    )


def _read_records_by_width(
    valid_files: DataFrame, width: int, paths: list[str], max_line_length: int
) -> DataFrame:
    """Read the records of the `valid_files` whose headers have `width` columns."""
    cell_columns = [f"cell_{position}" for position in range(width)]
    schema = ", ".join(f"{name} string" for name in (*cell_columns, "misshapen"))
    options = CSV_OPTIONS | {
        "multiLine": True,
        "maxColumns": _DEFAULT_MAX_COLUMNS + max_line_length,
    }
    raw_df = read_files(valid_files.sparkSession, paths, "csv", schema, **options)
    raw_df = raw_df.select(
        "*", source_file(), F.monotonically_increasing_id().alias("position")
    )

    field_names = (
        "date",
        *TRACKER_COLUMNS,
        *(name for measures in FEEDS.values() for name in measures),
    )
    field_indexes = (
        F.expr(f"int(array_position(names, '{name}') - 1) AS {name}")
        for name in field_names
    )
    lookup_df = valid_files.select(
        "file", *parse_partition_columns(), F.struct(*field_indexes).alias("place")
    )

    def get_field(name: str) -> Column:
        return F.get(F.array(*cell_columns), F.col(f"place.{name}"))

    day = parse_date(get_field("date"))
    defect = F.when(F.isnotnull("misshapen"), "wrong field count").when(
        day.isNull(), "not a date"
    )
    raw_record = F.coalesce(
        "misshapen", F.to_csv(F.struct(*cell_columns), _RAW_CSV_OPTIONS)
    )
    typed_df = raw_df.join(F.broadcast(lookup_df), "file").select(
        "file",
        *parse_partition_columns(),
        "position",
        defect.alias("defect"),
        F.when(defect.isNotNull(), raw_record).alias("record"),
        day.alias("date"),
        *(get_field(name).alias(name) for name in TRACKER_COLUMNS),
        *(
            F.when(F.col("feed") == feed, parse(get_field(name))).alias(name)
            for feed, measures in FEEDS.items()
            for name, parse in measures.items()
        ),
    )
    file_window = Window.partitionBy("file").orderBy("position")
    running_counts = {
        "record_no": F.count_if(F.isnull("defect")),
        "position": F.row_number(),
    }
    numbered_df = typed_df.withColumns(
        {name: count.over(file_window) for name, count in running_counts.items()}
    )
    return numbered_df.filter("position > 1").drop("position")
