"""Page views, clicks and sales for product carousels and trend lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.dates import ALL_DAYS, DateRange
from footfall.operators.filters import PAGEVIEW_FILTER, DimensionFilter, exact_filter
from footfall.operators.report import build_report
from footfall.operators.shaping import clean_text
from footfall.plans.restate import restate
from footfall.plans.run import AD_HOC_RUN, Run
from footfall.sinks.layouts import partition_by_day, partition_by_month
from footfall.sources.hits import read_hits
from footfall.sources.tables import DataDir

# Carousel names are prefixed with the page type they are designed for.
CAROUSEL_PREFIXES = (
    "BRAND",
    "CMP",
    "HOME",
    "LANDING",
    "PDP",
    "PLP",
    "PROFILE",
    "SEARCH",
    "INCREDIBLE",
    "THANKYOU",
)
TREND_PREFIX = "trend"

_COLUMN_WIDTHS = {"list_name": 190}
# Carousel sales are final after three days.
_LAG_DAYS = 3


def tidy_list_names(rows: DataFrame) -> DataFrame:
    """Clean `list_name` and truncate it to the target column width."""
    return clean_text(rows, _COLUMN_WIDTHS)


def _list_prefix_filter(prefixes: Sequence[str]) -> DimensionFilter:
    return DimensionFilter("list_name", "begins_with", tuple(prefixes))


def carousel_performance(
    spark: SparkSession,
    data_dir: DataDir,
    run: Run = AD_HOC_RUN,
    days: DateRange | None = None,
    prefixes: Sequence[str] = CAROUSEL_PREFIXES,
) -> DataFrame:
    """Compute clicks, cart adds and purchases per carousel, with one row per day and page.

    `days` defaults to all dates up to three days before the run date.
    """
    placements = build_report(
        read_hits(spark, data_dir, days or DateRange(last=run.days_ago(_LAG_DAYS))),
        ["date", "view_name", "list_name", "page_path"],
        ["list_clicks", "adds_to_cart", "unique_purchases", "revenue_per_purchase"],
        [
            _list_prefix_filter(prefixes),
            exact_filter("hit_type", "list_click", "add_to_cart", "purchase"),
        ],
    )
    return tidy_list_names(placements.drop("page_path")).withColumnsRenamed(
        {"list_name": "carousel_name", "list_clicks": "clicks"}
    )


def carousel_performance_daily(
    spark: SparkSession,
    data_dir: DataDir,
    run: Run = AD_HOC_RUN,
    prefixes: Sequence[str] = CAROUSEL_PREFIXES,
) -> DataFrame:
    """Materialize carousel performance, restating eight to three days before the run date."""

    def build(days: DateRange) -> DataFrame:
        return carousel_performance(spark, data_dir, run, days, prefixes)

    lookback_window = run.recent(8, _LAG_DAYS)
    target = run.target(spark, "carousel_performance_daily", partition_by_day())
    return restate(
        target, build, lookback_window, history=lookback_window.with_history()
    )


def carousel_page_views(
    spark: SparkSession,
    data_dir: DataDir,
    days: DateRange = ALL_DAYS,
    prefixes: Sequence[str] = CAROUSEL_PREFIXES,
) -> DataFrame:
    """Count daily page views by page and displayed carousel."""
    return build_report(
        read_hits(spark, data_dir, days),
        ["date", "view_name", "list_name", "page_path"],
        ["page_views"],
        [PAGEVIEW_FILTER, _list_prefix_filter(prefixes)],
    )


def trend_list_sales(
    spark: SparkSession,
    data_dir: DataDir,
    run: Run = AD_HOC_RUN,
    views: Sequence[str] = (),
) -> DataFrame:
    """Restate the last five days of purchases attributed to trend lists.

    If `views` is given, only those views are processed. Existing rows are retained for any date
    and view that has no new rows.
    """

    def build(days: DateRange) -> DataFrame:
        sales = build_report(
            read_hits(spark, data_dir, days, views),
            ["date", "view_name", "list_name"],
            ["revenue_per_purchase", "unique_purchases"],
            [exact_filter("hit_type", "purchase"), _list_prefix_filter([TREND_PREFIX])],
        )
        return tidy_list_names(sales)

    target = run.target(spark, "trend_list_sales", partition_by_month())
    return restate(
        target, build, run.recent(4), slices=["date", "view_name"], views=views
    )
