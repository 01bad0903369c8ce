"""Read raw responses from the reporting and mailing services, stored as one JSON file each.

Files may be at any depth of a landing folder, plain or compressed according to their extension.
Metadata that is not in the body comes from percent-encoded ``name=value`` path parts, in any order:

    feed=report/kind=page_paths/view_name=Web/report_date=2021-04-08/
        fetched_at=2021-04-09T03%3A00%3A00/page_no=0.json.gz

It can also come from manifests, which take precedence: ``*.jsonl`` files with one line per
response, whose `file` is relative to the manifest's folder. Empty files are only detected if a
manifest lists them.

    {"file": "17.json.gz", "feed": "report", "file_id": 17, "kind": "page_paths",
     "view_name": "Web", "report_date": "2021-04-08", "page_no": 0,
     "fetched_at": "2021-04-09T03:00:00"}

The ``email`` feed also has `kind` and `fetched_at`, plus a `campaign_id` on its summaries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.parsing import parse_json_object
from footfall.operators.shaping import union_by_name
from footfall.session import staged
from footfall.sources.landing import (
    HIVE_DEFAULT_PARTITION,
    collect_paths_within_limit,
    list_files,
    read_files,
    small_files,
    source_file,
    percent_decode,
)
from footfall.sources.mounted import is_mounted, read_file_contents, walk_files

_MANIFEST_SUFFIX = ".jsonl"
_MANIFEST_SCHEMA = """
    file string, feed string, file_id bigint, kind string, view_name string, report_date date,
    page_no int, campaign_id string, fetched_at timestamp_ntz
"""
_HAS_REQUIRED_METADATA = """
    file_id IS NOT NULL AND kind IS NOT NULL AND fetched_at IS NOT NULL AND (
        feed = 'email' OR feed = 'report'
        AND view_name IS NOT NULL AND report_date IS NOT NULL AND page_no IS NOT NULL)
"""


def list_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List every response `file` that has landed or appears in a manifest, with its metadata.

    Incomplete metadata in a manifest entry or path is ignored. If a file has several entries, the
    latest fetch is used. A path without a `file_id` uses its hash as the ID.
    """
    if is_mounted(spark, landing_dir):
        listing = walk_files(spark, landing_dir)
    else:
        with small_files(spark):
            listing = staged(list_files(spark, landing_dir), "listing")
    is_manifest = F.col("file").endswith(_MANIFEST_SUFFIX)
    manifest_paths = collect_paths_within_limit(listing.filter(is_manifest))
    glob_options = {
        "pathGlobFilter": f"*{_MANIFEST_SUFFIX}",
        "recursiveFileLookup": True,
    }
    input_paths = [landing_dir] if manifest_paths is None else manifest_paths
    manifest_entries = read_files(
        spark, input_paths, "json", _MANIFEST_SCHEMA, **glob_options
    )
    full_path = F.concat(F.regexp_replace(source_file(), "[^/]+$", ""), "file")
    metadata_columns = [
        name for name in manifest_entries.columns if name not in ("file", "fetched_at")
    ]
    latest_entries = (
        manifest_entries.withColumn("file", full_path)
        .filter(f"file IS NOT NULL AND {_HAS_REQUIRED_METADATA}")
        .groupBy("file")
        .agg(F.max(F.struct("fetched_at", *metadata_columns)).alias("latest"))
    )
    landed_files = listing.filter(~is_manifest)
    path_metadata = F.when(
        F.expr(_HAS_REQUIRED_METADATA), F.struct("fetched_at", *metadata_columns)
    ).alias("own")
    path_metadata_df = landed_files.withColumns(_parse_path_metadata()).select(
        *landed_files.columns, path_metadata
    )
    joined_df = path_metadata_df.join(latest_entries, "file", "full").withColumn(
        "facts", F.coalesce("latest", "own")
    )
    return joined_df.select(*landed_files.columns, "facts.*")


def _parse_path_metadata() -> dict[str, Column]:
    """Parse the manifest fields from the path in `file`, using the innermost match for each."""
    path = F.regexp_replace("file", r"\.json(\.\w+)?$", "")
    metadata = {}
    for field in StructType.fromDDL(_MANIFEST_SCHEMA)[1:]:
        raw_value = F.nullif(
            F.regexp_extract(path, f"^.*/{field.name}=([^/]*)", 1), F.lit("")
        )
        decoded_value = F.when(raw_value == HIVE_DEFAULT_PARTITION, "").otherwise(
            percent_decode(raw_value)
        )
        metadata[field.name] = decoded_value.try_cast(field.dataType)
    return metadata | {"file_id": F.coalesce(metadata["file_id"], F.xxhash64("file"))}


def _with_text(listing: DataFrame, landing_dir: str) -> DataFrame:
    """Add each file's text as `value`. Truncated or unreadable files yield no row.

    A small listing is read by explicit path. A large one is read in a single scan of the folder,
    which opens only the files within the listing's range of modification times.
    """
    spark = listing.sparkSession
    options = {"wholetext": True, "ignoreCorruptFiles": True}
    if (paths := collect_paths_within_limit(listing)) is not None:
        contents_df = read_files(spark, paths, "text", **options)
        listing = F.broadcast(listing)
    else:
        mtime_range = listing.agg(F.min("changed_at"), F.max("changed_at")).first()
        contents_df = (
            read_files(
                spark, [landing_dir], "text", recursiveFileLookup=True, **options
            )
            .filter(
                F.unix_micros("_metadata.file_modification_time").between(*mtime_range)
            )
            .filter(~F.col("_metadata.file_name").endswith(_MANIFEST_SUFFIX))
        )
    return contents_df.select(source_file(), "value").join(listing, "file")


def _validate_bodies(contents_df: DataFrame) -> DataFrame:
    """Validate each `value` and stage it as a `body` or a `defect`. `opened` is false for nulls."""
    defect = F.when(~F.is_valid_utf8("value"), "not UTF-8").when(
        parse_json_object("value", "unread string").isNull(), "not one JSON object"
    )
    body = F.when(F.isnull("defect"), F.col("value"))
    validated_df = contents_df.withColumns(
        {"opened": F.isnotnull("value"), "defect": defect}
    )
    return staged(validated_df.withColumn("body", body).drop("value"), "responses")


def _with_body(listing: DataFrame, landing_dir: str) -> DataFrame:
    """Read and validate files, falling back to Spark's reader for any not readable directly."""
    spark, result_dfs = listing.sparkSession, []
    if is_mounted(spark, landing_dir):
        direct_read_df = _validate_bodies(read_file_contents(listing))
        result_dfs.append(direct_read_df.filter("opened"))
        listing = direct_read_df.filter("NOT opened").select(listing.columns)
    if not result_dfs or not listing.isEmpty():
        with small_files(spark):
            result_dfs.append(_validate_bodies(_with_text(listing, landing_dir)))
    return union_by_name(result_dfs).drop("opened")


def read_responses(listing: DataFrame, landing_dir: str) -> DataFrame:
    """Add each file's `body` or `defect` to any subset of the `list_responses` of `landing_dir`.

    The body is the exact text of a file that contains a single JSON object.
    """
    read_df = _with_body(
        listing.filter("length IS NOT NULL AND feed IS NOT NULL"), landing_dir
    )
    defect = (
        F.when(F.isnull("feed"), "in no manifest")
        .when(F.isnull("length"), "empty or missing")
        .otherwise("cut off or unreadable")
    )
    unread_df = listing.join(read_df, "file", "left_anti").withColumn("defect", defect)
    return union_by_name([read_df, unread_df])
