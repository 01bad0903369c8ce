"""Product listing filter usage, parsed from URL query strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import DateRange
from footfall.jobs.audience.presence import read_visitor_slots
from footfall.jobs.content.pages import VIEW_COUNT_METRICS, count_path_views
from footfall.operators.page_rules import LISTING_RULES, Rules
from footfall.operators.pages import matches_any, with_matching_rule
from footfall.operators.shaping import cut_text, explode_query_params
from footfall.plans.restate import restate
from footfall.plans.run import AD_HOC_RUN, Run
from footfall.sinks.layouts import partition_by_day
from footfall.sources.hits import read_hits
from footfall.sources.tables import DataDir

# Column widths of the filter table.
_COLUMN_WIDTHS = {"source_url": 45, "filter_name": 15, "filter_value": 95}


def count_filter_usage(
    hits: DataFrame, rules: Rules = LISTING_RULES, slots: DataFrame | None = None
) -> DataFrame:
    """Count daily page views per listing URL, exploded to one row per filter in the URL.

    The search parameter `q` and parameters with empty values are not treated as filters. Pages
    classified as search only because of their query string are excluded.
    """
    listing_conditions = [
        F.col("page_path").contains("?"),
        matches_any("page_path", rules),
    ]
    path_counts = count_path_views(hits, listing_conditions, slots=slots)
    filter_usage = (
        explode_query_params(
            with_matching_rule(path_counts, "page_path", rules), "page_path"
        )
        .selectExpr(
            "date",
            "view_name",
            "rule.page_type",
            "substring_index(page_path, '?', 1) AS source_url",
            "param_name AS filter_name",
            "param_value AS filter_value",
            *VIEW_COUNT_METRICS,
        )
        .filter("filter_name != 'q' AND filter_value IS DISTINCT FROM ''")
        .filter("page_type != 'search' OR contains(source_url, 'search')")
    )
    return cut_text(filter_usage, _COLUMN_WIDTHS)


def url_filter_usage(
    spark: SparkSession,
    data_dir: DataDir,
    run: Run = AD_HOC_RUN,
    rules: Rules = LISTING_RULES,
) -> DataFrame:
    """Restate listing filter usage for the three days before the run date."""

    def build(days: DateRange) -> DataFrame:
        hits = read_hits(spark, data_dir, days)
        slots = read_visitor_slots(spark, data_dir, run, days)
        return count_filter_usage(hits, rules, slots)

    target = run.target(spark, "url_filter_usage", partition_by_day())
    recent_days = run.recent(3, 1)
    return restate(
        target,
        build,
        recent_days,
        slices=["date", "page_type"],
        history=recent_days.with_history(),
    )
