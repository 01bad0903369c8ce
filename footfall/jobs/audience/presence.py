"""Visitor activity summaries: daily for long-window user counts, half-hourly for sessionization.

Both tables are optional. When they exist in the warehouse, other jobs scan fewer hits.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.dates import DateRange
from footfall.operators.hits import view_filter
from footfall.operators.sessions import SLOT_KEY, merge_slots, summarize_slots
from footfall.plans.digest import HitSummaryTable
from footfall.plans.run import AD_HOC_RUN, Run
from footfall.sources.tables import DataDir

_VISITOR_DAYS_DIGEST = HitSummaryTable(
    "visitor_days",
    "date date, view_name string, user_id bigint, device string",
    lambda hits: hits.select("date", "view_name", "user_id", "device").distinct(),
    distinct=True,
)
_VISITOR_SLOTS_DIGEST = HitSummaryTable(
    "visitor_slots",
    """
    user_id bigint, view_name string, date date, slot bigint,
    first_ts timestamp_ntz, last_ts timestamp_ntz, least_hit_id bigint,
    opening struct<ts timestamp_ntz, hit_id bigint, session_id bigint>,
    first_view struct<ts timestamp_ntz, hit_id bigint, first_pageview_id bigint>,
    landing struct<ts timestamp_ntz, hit_id bigint, landing_path string>,
    origin struct<
        ts timestamp_ntz, hit_id bigint,
        source string, medium string, campaign string, keyword string, ad_content string>
    """,
    summarize_slots,
)
DIGESTS = (_VISITOR_DAYS_DIGEST, _VISITOR_SLOTS_DIGEST)


def visitor_days(
    spark: SparkSession, data_dir: DataDir, run: Run = AD_HOC_RUN
) -> DataFrame:
    """Incrementally load each visitor's active days and devices, reading only new files.

    Late, overlapping and duplicate files are safe. A reload overwrites its date range instead.
    """
    return _VISITOR_DAYS_DIGEST.load(spark, data_dir, run)


def read_visitor_days(
    spark: SparkSession, data_dir: DataDir, run: Run, *date_ranges: DateRange
) -> DataFrame:
    """Read the `visitor_days` rows for the given date ranges. The result may contain duplicates.

    If the table exists in the warehouse, it is read in place of the files already loaded into it.
    """
    return _VISITOR_DAYS_DIGEST.known(spark, data_dir, run, *date_ranges)


def visitor_slots(
    spark: SparkSession, data_dir: DataDir, run: Run = AD_HOC_RUN
) -> DataFrame:
    """Incrementally load the half-hour slots used for sessionization, reading only new files.

    Returns each visitor's slots with their first and last timestamps, landing page and first source.
    Late, overlapping and duplicate files are safe. A reload overwrites its date range instead.
    """
    return merge_slots(_VISITOR_SLOTS_DIGEST.load(spark, data_dir, run)).select(
        *SLOT_KEY,
        "first_ts",
        "last_ts",
        "landing.landing_path",
        "origin.source",
        "origin.medium"
    )


def read_visitor_slots(
    spark: SparkSession,
    data_dir: DataDir,
    run: Run,
    days: DateRange,
    views: Sequence[str] = (),
) -> DataFrame | None:
    """Read a report's `slots` for the given days and views, or None if `visitor_slots` is absent."""
    if not _VISITOR_SLOTS_DIGEST.is_kept(spark, run):
        return None
    return merge_slots(
        _VISITOR_SLOTS_DIGEST.known(spark, data_dir, run, days).filter(
            view_filter(views)
        )
    )
