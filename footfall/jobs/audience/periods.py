"""User counts for the manually maintained table comparing each day to last month and last year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import (
    EMPTY_DATE_RANGE,
    DateRange,
    is_one_of,
    merge_ranges,
)
from footfall.jobs.audience.presence import read_visitor_days
from footfall.operators.distinct_users import range_users
from footfall.plans.run import AD_HOC_RUN, Run
from footfall.plans.update import sync_rows, update_cells
from footfall.sinks.audit import Mode
from footfall.sinks.layouts import partition_by_month
from footfall.sources.tables import DataDir, read_table

# Maps each cell (user count column) to the columns holding its start and end dates.
CELL_RANGES = {
    "cm_users": ("current_month_start", "current_month_end"),
    "lm_users": ("last_month_start", "last_month_end"),
    "ly_users": ("last_year_start", "last_year_end"),
    "cd_users": ("report_date", "report_date"),
}

_BACKFILLED = "backfilled"


def explode_cell_ranges(periods: DataFrame) -> DataFrame:
    """Unpivot periods to one row per `id` and `cell`, dropping invalid date ranges."""
    stack_args = ", ".join(
        f"'{cell}', {start}, {end}" for cell, (start, end) in CELL_RANGES.items()
    )
    unpivot_expr = (
        f"stack({len(CELL_RANGES)}, {stack_args}) AS (cell, first_date, last_date)"
    )
    ranges = periods.selectExpr("id", "app_type AS view_name", unpivot_expr)
    return ranges.filter("first_date <= last_date")


def count_cell_users(visits: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count distinct users per period `id` and cell range. Cells with no users are null."""
    user_days = visits.select("user_id", "view_name", "date").distinct()
    user_counts = range_users(user_days, ["view_name"], ranges)
    pivot_exprs = (
        F.expr(f"max(if(cell = '{cell}', users, NULL)) AS {cell}")
        for cell in CELL_RANGES
    )
    return user_counts.groupBy("id").agg(*pivot_exprs)


def period_users(
    spark: SparkSession, data_dir: DataDir, run: Run = AD_HOC_RUN
) -> DataFrame:
    """Sync the stored period table with its source, then populate its user counts."""
    return load_periods(spark, data_dir, run).select(
        "id", "app_type", "report_date", *CELL_RANGES
    )


def load_periods(spark: SparkSession, data_dir: DataDir, run: Run) -> DataFrame:
    """Run the `period_users` load and return the stored table with its ranges and `sync_state`.

    The sync applies inserts, updates and deletes while preserving populated cells. Populating the
    counts never inserts rows. The first run backfills every settled report date; later runs update
    the last five. A cell keeps its value if its range is invalid or contains no hits. A reload
    recomputes the rows for its dates from scratch.
    """
    target = run.target(
        spark,
        "period_users",
        partition_by_month("report_date"),
        date_column="report_date",
    )
    with target.failures_logged(Mode.UPDATE):
        source = read_table(spark, data_dir, "report_periods")
        stored = sync_rows(target, source, "id", CELL_RANGES)
        needs_update = DateRange(run.days_ago(6), run.settled).holds("report_date")
        if run.mending.outdated:
            needs_update = is_one_of("report_date", run.mending.outdated)
        elif not target.table.read_note(_BACKFILLED):
            needs_update = DateRange(last=run.settled).holds("report_date")
        elif run.mending.reload:
            needs_update = run.mending.reload.holds("report_date")
        elif run.mending.corrected:
            settled_days = (day for day in run.mending.corrected if day <= run.settled)
            needs_update = is_one_of("report_date", settled_days)
        to_update = stored.filter(needs_update)
        ranges = explode_cell_ranges(to_update)
        visits = read_visitor_days(
            spark, data_dir, run, *_get_scan_ranges(ranges) or [EMPTY_DATE_RANGE]
        )
        counts = count_cell_users(visits, ranges)
        if run.mending.reload or run.mending.corrected:
            to_update = to_update.drop(*CELL_RANGES).join(
                source.select("id", *CELL_RANGES), "id"
            )
            to_update, counts = to_update.select(stored.columns), to_update.select(
                "id"
            ).join(counts, "id", "left")
        stored = update_cells(target, to_update, counts, "id")
        target.table.write_note(_BACKFILLED, "done")
    return stored


def _get_scan_ranges(ranges: DataFrame) -> list[DateRange]:
    """Return the disjoint date ranges to read, so a daily run can skip the months between them."""
    cell_bounds = (
        ranges.groupBy("cell").agg(F.min("first_date"), F.max("last_date")).drop("cell")
    )
    return merge_ranges(DateRange(*row) for row in cell_bounds.collect())
