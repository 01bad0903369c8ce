"""App installs and revenue per advertising tracker."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.dates import DateRange, month_start
from footfall.functions.text import NOT_SET
from footfall.jobs.landed.ingest import APP_PARTITIONING, attribution_mirror
from footfall.operators.shaping import clean_text, derive_rates
from footfall.plans.catch_up import catch_up
from footfall.plans.mirror import Mirror, MirrorOutput
from footfall.plans.progress import read_committed_rows
from footfall.plans.run import AD_HOC_RUN, Run
from footfall.plans.target import LoadTarget
from footfall.session import create_empty_df, create_small_df, staged
from footfall.sinks import files
from footfall.sinks.audit import Mode
from footfall.sinks.layouts import partition_by_month
from footfall.sinks.table import Table
from footfall.sources.attribution_feed import (
    APP_COLUMNS,
    APP_DAY_SCHEMA,
    FEEDS,
    TRACKER_COLUMNS,
    TYPED_LINE_SCHEMA,
    select_invalid_lines,
    build_app_filter,
    parse_lines,
    select_valid_lines,
)
from footfall.sources.landing import list_files, read_files, source_file
from footfall.sources.tables import DataDir, Inputs, read_table

_JOB = "app_attribution"
_INPUT = "attribution_lines"
_MIRRORED_LINE_SCHEMA = f"{TYPED_LINE_SCHEMA}, file string"

# Attribution data is considered final after three days, though up to 10% of rows may still change.
_LAG_DAYS = 3
_TOLERANCE = 0.1

# Column widths of the attribution table.
_COLUMN_WIDTHS = {
    "tracker_token": 20,
    "network": 100,
    "campaign": 300,
    "adgroup": 500,
    "creative": 500,
    "region": 20,
    "os_name": 20,
}


def merge_feeds(lines: DataFrame) -> DataFrame:
    """Return one row per app, day and tracker, with the latest metrics from each feed.

    Grouping both feeds together acts as a null-safe full outer join and deduplicates restated
    lines in the same shuffle. Missing metrics default to zero, and revenue is truncated to an
    integer.
    """
    metrics = (
        F.expr(
            f"bigint(coalesce(max_by({name}, line_id) FILTER (WHERE feed = '{feed}'), 0)) AS {name}"
        )
        for feed, names in FEEDS.items()
        for name in names
    )
    return clean_text(
        lines.groupBy(*APP_COLUMNS, "date", *TRACKER_COLUMNS).agg(*metrics),
        _COLUMN_WIDTHS,
    )


def read_attribution_feed(
    spark: SparkSession,
    data_dir: DataDir,
    run: Run = AD_HOC_RUN,
    app: str | None = None,
    sandbox: bool | None = None,
) -> DataFrame:
    """Return the valid lines of both attribution feeds as typed rows.

    Invalid lines are written to the `attribution_quarantine` table with their validation errors.
    """
    app_filter = build_app_filter(app, sandbox)
    parsed = parse_lines(read_table(spark, data_dir, _INPUT).filter(app_filter))
    quarantine_table = Table(
        spark, run.path(spark, "attribution_quarantine"), APP_PARTITIONING
    )
    quarantine_table.replace_where(select_invalid_lines(parsed), app_filter)
    return select_valid_lines(parsed)


def app_attribution(
    spark: SparkSession,
    data_dir: DataDir,
    run: Run = AD_HOC_RUN,
    app: str | None = None,
    sandbox: bool | None = None,
    ingested: bool = False,
) -> DataFrame:
    """Catch up daily clicks, installs, sessions and revenue per tracker, for one app or all.

    Each app and its sandbox have their own folders and resume after their own last day. An `app`
    that the feeds do not know is refused. Lines are parsed once, when their file is new, into a
    typed table from which a run reads only the months that it needs. A reload reads the files that
    fed its days again. If `ingested`, the lines are those that `load_attribution_files` stored.
    """
    run, app_filter = run.located(spark), build_app_filter(app, sandbox)
    target = run.target(
        spark, _JOB, APP_PARTITIONING | partition_by_month(), series=APP_COLUMNS
    )
    mirror = attribution_mirror(spark, run) if ingested else _line_mirror(spark, run)
    with target.failures_logged(Mode.DISPATCH):
        if app is not None:
            lines_output = mirror.outputs["lines"]
            source_lines = (
                lines_output.read() if ingested else read_table(spark, data_dir, _INPUT)
            )
            if source_lines.filter(app_filter).isEmpty():
                raise ValueError(f"unknown app {app!r} (sandbox: {sandbox})")
    if not ingested:
        reload_range = run.mending.reload
        overlaps_reload = (
            F.exists("lines", lambda app_day: reload_range.holds(app_day["date"]))
            if reload_range
            else False
        )
        with target.failures_logged(Mode.INSERT):
            _ingest_lines(
                mirror,
                Inputs.of(data_dir),
                withdrawn=overlaps_reload,
                again=overlaps_reload,
            )

    def build(days: DateRange) -> DataFrame:
        partition_filter = (
            F.lit(True) if run.mending.reload else _incremental_partition_filter(target)
        )
        return _read_merged_feeds(mirror, app_filter & partition_filter & days.holds())

    return catch_up(
        target, build, run.days_ago(_LAG_DAYS), _TOLERANCE, app_filter
    ).drop("version")


def correct_app_attribution(
    spark: SparkSession,
    data_dir: DataDir,
    run: Run = AD_HOC_RUN,
    app: str | None = None,
    sandbox: bool | None = None,
    ingested: bool = False,
) -> DataFrame:
    """Rebuild only the dates of each app affected by late-arriving, modified or deleted files.

    The table then matches a full `app_attribution` load of the current files, so lines from
    deleted files are removed. The result includes each row's `version`: the number of feed changes
    that had been ingested when the row was built.
    """
    run = run.located(spark)
    keys = [*APP_COLUMNS, "date"]
    target = run.target(
        spark, _JOB, APP_PARTITIONING | partition_by_month(), series=APP_COLUMNS
    )
    mirror = attribution_mirror(spark, run) if ingested else _line_mirror(spark, run)
    with target.failures_logged(Mode.CORRECTION):
        if not ingested:
            _ingest_lines(mirror, Inputs.of(data_dir), withdrawn=True)
        lines_output = mirror.outputs["lines"]
        schema = _read_merged_feeds(mirror, F.lit(False)).schema
        is_committed = F.col("version") <= mirror.index.version()
        changed_slices = lines_output.changed_slices().filter(
            is_committed & build_app_filter(app, sandbox)
        )
        existing_rows = target.table.read(
            schema, target.table.on_days_of(changed_slices)
        )
        built_versions = existing_rows.groupBy(*keys).agg(
            F.min("version").alias("built")
        )
        is_eligible = F.isnotnull("built") | (F.col("date") <= run.days_ago(_LAG_DAYS))
        eligible_slices = staged(
            changed_slices.join(built_versions, keys, "left").filter(is_eligible),
            "slices",
        )
        stale_slices = eligible_slices.filter(
            "built IS NULL OR built < version"
        ).select(*keys)
        if not stale_slices.isEmpty():
            rows = _read_merged_feeds(
                mirror, lines_output.table.on_days_of(stale_slices)
            ).join(stale_slices, keys, "left_semi")
            target.replace_slices(
                target.traced(rows, "correction"), keys, Mode.CORRECTION, stale_slices
            )
        lines_output.settle(eligible_slices)
        return target.table.read(schema)


def _line_mirror(spark: SparkSession, run: Run) -> Mirror:
    typed_table = Table(
        spark,
        run.path(spark, "typed_feeds/attribution"),
        APP_PARTITIONING | partition_by_month(),
        ("date",),
    )
    return Mirror(
        run.file_index(spark, _INPUT),
        {"lines": MirrorOutput(typed_table, _MIRRORED_LINE_SCHEMA, APP_DAY_SCHEMA)},
    )


def _ingest_lines(
    mirror: Mirror,
    inputs: Inputs,
    withdrawn: Column | bool,
    again: Column | bool = False,
) -> None:
    """Ingest the input files. A DataFrame input is treated as one file that is always replaced."""
    spark = mirror.index.spark
    location = inputs.location(_INPUT)

    def parse_valid_lines(lines: DataFrame) -> dict[str, DataFrame]:
        conformed_lines = read_table(
            spark, inputs.with_table(_INPUT, lines), _INPUT, ["file"]
        )
        return {
            "lines": staged(
                select_valid_lines(parse_lines(conformed_lines), "file"), "lines"
            )
        }

    def parse_files(files_df: DataFrame) -> dict[str, DataFrame]:
        if not (paths := [path for (path,) in files_df.select("file").collect()]):
            return {
                "lines": create_empty_df(
                    spark, StructType.fromDDL(_MIRRORED_LINE_SCHEMA)
                )
            }
        read_options = (
            {}
            if paths == [files.qualify_path(spark, location)]
            else {"basePath": location}
        )
        return parse_valid_lines(
            read_files(spark, paths, "parquet", **read_options).withColumn(
                "file", source_file()
            )
        )

    if isinstance(location, DataFrame):
        listing = create_small_df(spark, [{"file": uuid.uuid4().hex}], "file string")
        all_lines = location.withColumn("file", F.lit(listing.first().file))
        mirror.absorb(
            listing,
            lambda files_df: parse_valid_lines(
                all_lines.join(files_df, "file", "left_semi")
            ),
            True,
        )
    else:
        mirror.absorb(list_files(spark, location), parse_files, withdrawn, again)


def _read_merged_feeds(mirror: Mirror, condition: Column) -> DataFrame:
    """Apply `merge_feeds` to the mirrored lines matching `condition` and add the feed `version`."""
    lines = mirror.outputs["lines"].read(condition)
    if "record_no" in lines.columns:
        lines = lines.withColumn("line_id", F.struct("landed_on", "file", "record_no"))
    return merge_feeds(lines).withColumn("version", F.lit(mirror.index.version()))


def _incremental_partition_filter(target: LoadTarget) -> Column:
    """Build a partition filter that prunes the months before each app's last loaded month."""
    committed_rows = read_committed_rows(target)
    partition_filter = F.lit(True)
    if committed_rows is not None:
        latest_months = committed_rows.groupBy(
            *map(F.expr, APP_PARTITIONING.values())
        ).agg(month_start(F.max("date")))
        for *partition_values, month in latest_months.collect():
            is_this_app = F.concat_ws("/", *APP_PARTITIONING) == "/".join(
                partition_values
            )
            partition_filter &= ~is_this_app | (F.col(*partition_by_month()) >= month)
    return partition_filter


def app_network_rollup(
    spark: SparkSession, data_dir: DataDir, run: Run = AD_HOC_RUN
) -> DataFrame:
    """Roll up monthly non-sandbox installs and revenue by app, ad network and campaign."""
    lines = read_table(spark, data_dir, _INPUT).filter(
        build_app_filter(None, sandbox=False)
    )
    finalized_lines = select_valid_lines(parse_lines(lines)).filter(
        F.col("date") <= run.days_ago(_LAG_DAYS)
    )
    keys = ["month", "app", "network", "campaign"]
    metrics = ["clicks", "installs", "revenue"]
    totals = (
        merge_feeds(finalized_lines)
        .withColumn("month", month_start("date"))
        .fillna(NOT_SET, ["network", "campaign"])
        .groupingSets([keys, keys[:3], keys[:2]], *keys)
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    level_expr = "nvl2(campaign, 'campaign', nvl2(network, 'network', 'app')) AS level"
    rates = {
        "install_rate": ("installs", "clicks"),
        "revenue_per_install": ("revenue", "installs"),
    }
    return derive_rates(
        totals.selectExpr(*keys[:2], level_expr, *keys[2:], *metrics), rates
    )
