"""Ad hoc reports with arbitrary dimensions, metrics and filters."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import ALL_DAYS, DateRange
from footfall.jobs.audience.profiles import read_first_pageviews
from footfall.operators.filters import DimensionFilter
from footfall.operators.hits import (
    IS_PAGEVIEW,
    IS_PURCHASE,
    VISITOR_KEY,
    deduplicate_hits,
)
from footfall.operators.metrics import DIMENSIONS, NEW_USER_AT
from footfall.operators.own_metrics import (
    Aggregate,
    Goal,
    CustomMetric,
    Ratio,
    resolve_metrics,
)
from footfall.operators.page_rules import SIGN_IN_PATHS
from footfall.operators.report import build_report
from footfall.plans.run import AD_HOC_RUN, Run
from footfall.sources.hits import read_hits
from footfall.sources.tables import DataDir

MAX_DIMENSIONS = 8


@dataclass(frozen=True)
class ReportRequest:
    """A report specification. `order` lists sort columns; a leading ``-`` means descending.

    `metrics` may refer to built-in metrics and to custom metrics defined in `own_metrics`.
    """

    dimensions: tuple[str, ...]
    metrics: tuple[str, ...]
    filters: tuple[DimensionFilter, ...] = ()
    views: tuple[str, ...] = ()
    days: DateRange = ALL_DAYS
    order: tuple[str, ...] = ()
    own_metrics: tuple[CustomMetric, ...] = ()

    def __post_init__(self) -> None:
        if undefined := set(self.metrics).difference(resolve_metrics(self.own_metrics)):
            raise ValueError(f"unknown metric {', '.join(sorted(undefined))}")
        if undefined := set(self.dimensions).difference(DIMENSIONS):
            raise ValueError(f"unknown dimension {', '.join(sorted(undefined))}")
        if len(self.dimensions) > MAX_DIMENSIONS:
            raise ValueError(f"a report takes at most {MAX_DIMENSIONS} dimensions")
        unknown_filter_columns = {
            dim_filter.column for dim_filter in self.filters
        } - set(DIMENSIONS)
        if unknown_filter_columns:
            raise ValueError(
                f"cannot filter on {', '.join(sorted(unknown_filter_columns))}: not a dimension"
            )
        unknown_sort_columns = {name.lstrip("-") for name in self.order} - {
            *self.dimensions,
            *self.metrics,
        }
        if unknown_sort_columns:
            raise ValueError(
                f"cannot order by {', '.join(sorted(unknown_sort_columns))}: not in the report"
            )

    @property
    def counts_new_users(self) -> bool:
        """Whether any metric or ratio operand depends on hits before the requested date range."""
        metric_defs = resolve_metrics(self.own_metrics)
        return any(NEW_USER_AT in metric_defs[name].reads for name in self.metrics)


LISTING_TRAFFIC = ReportRequest(
    dimensions=("month", "medium", "device"),
    metrics=(
        "users",
        "sessions",
        "hits",
        "page_views",
        "unique_page_views",
        "new_users",
        "total_events",
        "unique_events",
    ),
    filters=(
        DimensionFilter("page_path", "begins_with", ("/search/", "/brand/", "/main/")),
    ),
)

_CART_METRICS = (
    Goal("goal3_completions", 3),
    Goal("cart_goal_completions", f"{IS_PAGEVIEW} AND contains(page_path, '/cart/')"),
    Aggregate(
        "carted_products", "count_distinct", "product_id", "hit_type = 'add_to_cart'"
    ),
    Aggregate("largest_sale", "max", "revenue", IS_PURCHASE),
    Ratio("cart_goal_rate", "cart_goal_completions", "sessions"),
)
CART_GOALS = ReportRequest(
    dimensions=("date", "view_name", "medium"),
    metrics=("sessions", "users", *(metric.name for metric in _CART_METRICS)),
    own_metrics=_CART_METRICS,
)

PATH_FILTERS = {
    "exact": DimensionFilter("page_path", "exact", ("/",)),
    "partial": DimensionFilter("page_path", "partial", ("?sort=",)),
    "begins_with": DimensionFilter("page_path", "begins_with", ("/search/",)),
    "regexp": DimensionFilter("page_path", "regexp", ("/dkp-[0-9]+/",)),
    "exclude": DimensionFilter("page_path", "exclude", SIGN_IN_PATHS),
}


def custom_report(
    spark: SparkSession,
    data_dir: DataDir,
    run: Run = AD_HOC_RUN,
    request: ReportRequest = LISTING_TRAFFIC,
) -> DataFrame:
    """Build the requested report; by default, monthly listing-page traffic by medium and device."""
    data_dir = run.screened(spark, data_dir)
    hits = read_hits(spark, data_dir, request.days, request.views)
    first_views = None
    if request.counts_new_users:
        first_views = read_first_pageviews(spark, data_dir, run, request.days)
    report_args = request.dimensions, request.metrics, request.filters
    report = build_report(
        hits, *report_args, first_views, own_metrics=request.own_metrics
    )
    sort_columns = [
        F.desc(name[1:]) if name.startswith("-") else F.asc(name)
        for name in request.order
    ]
    return report.orderBy(*sort_columns) if sort_columns else report


def caller_defined_report(
    spark: SparkSession, data_dir: DataDir, run: Run = AD_HOC_RUN
) -> DataFrame:
    """Report daily cart goals and largest sales by medium, using custom metrics."""
    return custom_report(spark, data_dir, run, CART_GOALS)


def dimension_filter_report(
    spark: SparkSession,
    data_dir: DataDir,
    days: DateRange = ALL_DAYS,
    filters: Mapping[str, DimensionFilter] = PATH_FILTERS,
) -> DataFrame:
    """Count daily page views and users for each named filter in a single scan."""
    flags = {f"passes_{i}": name for i, name in enumerate(filters)}
    flag_columns = (filters[name].passes().alias(flag) for flag, name in flags.items())
    pageviews = read_hits(spark, data_dir, days).filter(IS_PAGEVIEW)
    per_user = (
        deduplicate_hits(pageviews, *VISITOR_KEY, "date", *flag_columns)
        .groupBy(*VISITOR_KEY, "date")
        .agg(*(F.count_if(flag).alias(flag) for flag in flags))
    )
    totals = (
        F.struct(
            F.lit(name).alias("filter_name"),
            F.expr(f"sum({flag}) AS page_views"),
            F.expr(f"count_if({flag} > 0) AS users"),
        )
        for flag, name in flags.items()
    )
    return (
        per_user.groupBy("date", "view_name")
        .agg(F.inline(F.array(*totals)))
        .filter("users > 0")
        .select("filter_name", "date", "view_name", "page_views", "users")
    )
