"""Help centre (FAQ) usage reports."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.dates import DateRange
from footfall.jobs.audience.presence import read_visitor_slots
from footfall.operators.filters import PAGEVIEW_FILTER, DimensionFilter, exact_filter
from footfall.operators.report import build_report
from footfall.operators.shaping import cut_text
from footfall.plans.catch_up import catch_up
from footfall.plans.reconcile import DEFAULT_TOLERANCE
from footfall.plans.run import AD_HOC_RUN, Run
from footfall.sinks.layouts import partition_by_month
from footfall.sources.hits import read_hits
from footfall.sources.tables import DataDir

_HELP_EVENT_FILTERS = (
    exact_filter("hit_type", "event"),
    exact_filter("event_category", "FAQ"),
)
_HELP_PAGE_FILTERS = (
    PAGEVIEW_FILTER,
    DimensionFilter("page_path", "partial", ("/faq/",)),
)
_PATH_WIDTH = 300


def faq_events(
    spark: SparkSession, data_dir: DataDir, run: Run = AD_HOC_RUN
) -> DataFrame:
    """Incrementally load daily help centre event and session counts by action and label."""

    def build(days: DateRange) -> DataFrame:
        events = build_report(
            read_hits(spark, data_dir, days),
            ["date", "view_name", "event_action", "event_label"],
            ["total_events", "sessions"],
            _HELP_EVENT_FILTERS,
            slots=read_visitor_slots(spark, data_dir, run, days),
        )
        return events.withColumnRenamed("sessions", "unique_events")

    target = run.target(spark, "faq_events", partition_by_month())
    return catch_up(target, build, run.settled, DEFAULT_TOLERANCE)


def faq_page_views(
    spark: SparkSession, data_dir: DataDir, run: Run = AD_HOC_RUN
) -> DataFrame:
    """Incrementally load daily page views for each help centre page."""

    def build(days: DateRange) -> DataFrame:
        hits = read_hits(spark, data_dir, days)
        pages = build_report(
            hits, ["date", "view_name", "page_path"], ["page_views"], _HELP_PAGE_FILTERS
        )
        return cut_text(pages, {"page_path": _PATH_WIDTH})

    target = run.target(spark, "faq_page_views", partition_by_month())
    return catch_up(target, build, run.settled, DEFAULT_TOLERANCE)
