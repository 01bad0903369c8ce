"""Page views by page type, landing page and supply category."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.dates import ALL_DAYS, DateRange
from footfall.functions.numbers import ratio
from footfall.jobs.audience.presence import read_visitor_slots
from footfall.operators.filters import PAGEVIEW_FILTER
from footfall.operators.page_rules import LANDING_RULES, PAGE_RULES, Rules
from footfall.operators.pages import main_page_type, with_page_types
from footfall.operators.report import Filter, build_report
from footfall.operators.sequences import pageview_steps
from footfall.operators.shaping import cut_text, replace_not_set, sum_by
from footfall.plans.catch_up import catch_up
from footfall.plans.reconcile import DEFAULT_TOLERANCE
from footfall.plans.restate import restate
from footfall.plans.run import AD_HOC_RUN, Run
from footfall.sinks.layouts import partition_by_day, partition_by_month
from footfall.sources.hits import read_hits
from footfall.sources.tables import DataDir

VIEW_COUNT_METRICS = ("page_views", "unique_page_views")

# Column widths of the page tables.
KEY_WIDTH = 195
_CATEGORY_WIDTH = 295


def count_path_views(
    hits: DataFrame,
    filters: Sequence[Filter] = (),
    first_views: DataFrame | None = None,
    slots: DataFrame | None = None,
) -> DataFrame:
    """Compute `VIEW_COUNT_METRICS` per day, view and raw path.

    Also computes `new_users` if `first_views` is provided.
    """
    metrics = [
        "page_views",
        "sessions",
        *([] if first_views is None else ["new_users"]),
    ]
    filters = [PAGEVIEW_FILTER, F.expr("page_path IS NOT NULL"), *filters]
    path_counts = build_report(
        hits, ["date", "view_name", "page_path"], metrics, filters, first_views, slots
    )
    return path_counts.withColumnRenamed("sessions", "unique_page_views")


def sum_by_page_type(
    rows: DataFrame,
    path: str,
    rules: Rules,
    measures: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Classify daily rows by their raw `path` column and sum `measures` by page type and key.

    The input is pre-aggregated by raw path, so the rules run once per path rather than once per hit.
    """
    classified = cut_text(with_page_types(rows, path, rules), {"page_key": KEY_WIDTH})
    return sum_by(
        classified, ["date", "view_name", "page_type", "page_key", *keys], measures
    )


def classify_pages(
    spark: SparkSession, data_dir: DataDir, rules: Rules = PAGE_RULES
) -> DataFrame:
    """List every distinct path with the page type and key assigned by each matching rule."""
    paths = read_hits(spark, data_dir).select("page_path").distinct()
    return with_page_types(paths, "page_path", rules)


def page_type_views(
    spark: SparkSession,
    data_dir: DataDir,
    run: Run = AD_HOC_RUN,
    rules: Rules = PAGE_RULES,
    append_only: bool = False,
) -> DataFrame:
    """Restate page views by page type and key from three days ago, clearing days that are now empty.

    With `append_only`, load incrementally after the last stored day instead.
    """

    def build(days: DateRange) -> DataFrame:
        hits = read_hits(spark, data_dir, days)
        slots = read_visitor_slots(spark, data_dir, run, days)
        return sum_by_page_type(
            count_path_views(hits, slots=slots), "page_path", rules, VIEW_COUNT_METRICS
        )

    target = run.target(spark, "page_type_views", partition_by_day())
    if append_only:
        return catch_up(target, build, run.settled)
    return restate(target, build, DateRange(run.days_ago(3)))


def landing_page_views(
    spark: SparkSession,
    data_dir: DataDir,
    run: Run = AD_HOC_RUN,
    rules: Rules = LANDING_RULES,
) -> DataFrame:
    """Incrementally load page views, attributed to their session's landing page and source."""

    def build(days: DateRange) -> DataFrame:
        dimensions = ["date", "view_name", "landing_path", "source_medium"]
        hits = read_hits(spark, data_dir, days)
        slots = read_visitor_slots(spark, data_dir, run, days)
        landings = build_report(
            hits, dimensions, VIEW_COUNT_METRICS, [PAGEVIEW_FILTER], slots=slots
        )
        landings = cut_text(landings, {"source_medium": KEY_WIDTH})
        return sum_by_page_type(
            landings, "landing_path", rules, VIEW_COUNT_METRICS, ["source_medium"]
        )

    return catch_up(
        run.target(spark, "landing_page_views", partition_by_day()), build, run.settled
    )


def category_views(
    spark: SparkSession, data_dir: DataDir, run: Run = AD_HOC_RUN
) -> DataFrame:
    """Incrementally load daily page views per supply category (null for uncategorized pages)."""

    def build(days: DateRange) -> DataFrame:
        dimensions = ["date", "view_name", "content_group"]
        hits = read_hits(spark, data_dir, days)
        slots = read_visitor_slots(spark, data_dir, run, days)
        category_counts = build_report(
            hits, dimensions, VIEW_COUNT_METRICS, [PAGEVIEW_FILTER], slots=slots
        )
        normalized = replace_not_set(category_counts, ["content_group"], None)
        truncated = cut_text(normalized, {"content_group": _CATEGORY_WIDTH})
        return truncated.withColumnRenamed("content_group", "supply_category")

    target = run.target(spark, "category_views", partition_by_month())
    return catch_up(target, build, run.settled, DEFAULT_TOLERANCE)


def page_type_transitions(
    spark: SparkSession,
    data_dir: DataDir,
    days: DateRange = ALL_DAYS,
    rules: Rules = PAGE_RULES,
) -> DataFrame:
    """Count transitions between page types, including entrances and exits."""
    steps = pageview_steps(
        read_hits(spark, data_dir, days), main_page_type("page_path", rules)
    )
    transitions_expr = """
        stack(2,
            if(is_entrance, '(entrance)', NULL), value,
            value, if(is_exit, '(exit)', next_value)
        ) AS (from_type, to_type)
    """
    transitions = (
        steps.selectExpr("view_name", transitions_expr)
        .filter("from_type IS NOT NULL")
        .groupBy("view_name", "from_type", "to_type")
        .agg(F.count("*").alias("moves"))
    )
    total_outgoing = F.sum("moves").over(Window.partitionBy("view_name", "from_type"))
    return transitions.withColumn("share", ratio("moves", total_outgoing))
