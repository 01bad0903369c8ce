"""Daily, month-to-date and trailing 30-day active users, for the Gregorian and Jalali calendars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import ALL_DAYS, ONE_DAY, DateRange, month_start
from footfall.functions.jalali import jalali_month_start
from footfall.functions.text import fill_not_set
from footfall.jobs.audience.presence import read_visitor_slots, read_visitor_days
from footfall.operators.distinct_users import window_users
from footfall.operators.report import build_report_input
from footfall.operators.shaping import union_by_name
from footfall.plans.catch_up import catch_up
from footfall.plans.reconcile import DEFAULT_TOLERANCE
from footfall.plans.run import AD_HOC_RUN, Run
from footfall.sinks.layouts import partition_by_month
from footfall.sources.hits import read_hits
from footfall.sources.tables import DataDir

TRAILING_DAYS = 30
# The longest window is a 31-day month.
LOOK_BACK_DAYS = 30


def active_users(
    hits_df: DataFrame,
    segments: Sequence[str],
    days: DateRange = ALL_DAYS,
    history_df: DataFrame | None = None,
    slots_df: DataFrame | None = None,
) -> DataFrame:
    """Compute sessions and the four user counts for `days`, grouped by `segments`.

    `segments` names string columns of `hits_df`. The 30-day lookback period only needs to know
    which users were active, so it is not sessionized. That activity is read from `history_df`
    (user, segment and date columns) if provided, otherwise from `hits_df`. `slots_df` optionally
    provides precomputed time slots for `days`, as in `build_report_input`.
    """
    user_day_keys = ("user_id", *segments, "date")
    visits_df = build_report_input(
        hits_df.filter(days.holds()), {*user_day_keys, "session"}, slots=slots_df
    )
    if days.first:
        lookback_df = (
            (hits_df if history_df is None else history_df)
            .select(*user_day_keys)
            .distinct()
        )
        visits_df = union_by_name(
            [visits_df, lookback_df.filter(F.col("date") < days.first)]
        )
    # Each user has at most 50 rows per day and segment here, so repartitioning by user is safe from
    # skew. One shuffle serves both this aggregation and the subsequent per-user sort by date.
    user_days_df = (
        visits_df.withColumns({name: fill_not_set(name) for name in segments})
        .repartition("user_id", *segments)
        .groupBy(*user_day_keys)
        .agg(F.count_distinct("session").alias("sessions"))
    )
    user_counts_df = window_users(
        user_days_df,
        segments,
        to_date={"mtd_users": month_start, "jalali_mtd_users": jalali_month_start},
        trailing={"users_30d": TRAILING_DAYS},
        sums=["sessions"],
    )
    return user_counts_df.filter(days.holds())


def active_users_by_device(
    spark: SparkSession, data_dir: DataDir, run: Run = AD_HOC_RUN
) -> DataFrame:
    """Incrementally load active users per view and device class."""
    return _load_active_users(
        spark, data_dir, run, "active_users_by_device", ["view_name", "device"]
    )


def active_users_total(
    spark: SparkSession, data_dir: DataDir, run: Run = AD_HOC_RUN
) -> DataFrame:
    """Incrementally load active users per view, deduplicating users across devices."""
    return _load_active_users(spark, data_dir, run, "active_users_total", ["view_name"])


def _load_active_users(
    spark: SparkSession,
    data_dir: DataDir,
    run: Run,
    job_name: str,
    segments: Sequence[str],
) -> DataFrame:
    def build_batch(days: DateRange) -> DataFrame:
        history_df = None
        if days.first:
            lookback_range = DateRange(
                days.first - LOOK_BACK_DAYS * ONE_DAY, days.first - ONE_DAY
            )
            history_df = read_visitor_days(spark, data_dir, run, lookback_range)
        hits_df = read_hits(spark, data_dir, days)
        slots_df = read_visitor_slots(spark, data_dir, run, days)
        return active_users(hits_df, segments, days, history_df, slots_df)

    return catch_up(
        run.target(spark, job_name, partition_by_month()),
        build_batch,
        run.settled,
        DEFAULT_TOLERANCE,
    )
