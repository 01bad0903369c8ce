"""Load the traffic-source, page-type, site-search and trend-list tables from landed reports.

Only the latest complete fetch of each report is read, and it overwrites only its own view and
dates, so an incomplete or empty fetch never deletes stored rows. A run parses only the requests
with a page in a new file, unless it is given explicit `days` or a reload range. The typed rows are
persisted because another request may contribute rows to the same view and date. A reload also
clears requests in its range that no longer have a complete fetch in the input.

Rows from deleted input files are retained, since the landing directory may be cleaned up. With
`withdrawals`, the affected requests are recomputed from the remaining files: each falls back to
an earlier fetch or is cleared. The table then matches a full reload.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import ALL_DAYS, DateRange, is_one_of
from footfall.jobs.content.pages import VIEW_COUNT_METRICS, sum_by_page_type
from footfall.jobs.merchandising.carousels import tidy_list_names
from footfall.jobs.traffic.acquisition import tidy_traffic_sources
from footfall.operators.page_rules import PAGE_RULES, Rules
from footfall.plans.run import AD_HOC_RUN, Run
from footfall.plans.target import LoadTarget
from footfall.session import staged
from footfall.sinks.audit import Mode
from footfall.sinks.layouts import partition_by_day, partition_by_month
from footfall.sinks.table import Table
from footfall.sources.report_pages import (
    REPORT_DATE_FIELD,
    REQUEST_KEYS,
    Field,
    count_field,
    get_latest_complete_pages,
    number_field,
    filter_to_matching_requests,
    report_rows,
)
from footfall.sources.tables import DataDir, read_table

_REPLACE_KEYS = ["date", "view_name"]

_TRAFFIC_SOURCE_FIELDS = {
    "source": Field("ga:source"),
    "medium": Field("ga:medium"),
    "campaign": Field("ga:campaign"),
    "keyword": Field("ga:keyword"),
    "ad_content": Field("ga:adContent"),
    "device": Field("ga:deviceCategory"),
    "os": Field("ga:operatingSystem"),
    "users": count_field("ga:users"),
    "sessions": count_field("ga:sessions"),
    "goal12_completions": count_field("ga:goal12Completions"),
}
_PAGE_PATH_FIELDS = {
    "page_path": Field("ga:pagepath"),
    "page_views": count_field("ga:pageviews"),
    "unique_page_views": count_field("ga:uniquePageviews"),
}
_SITE_SEARCH_FIELDS = {
    "search_exits": count_field("ga:searchExits"),
    "search_uniques": count_field("ga:searchUniques"),
    "search_refinements": count_field("ga:searchRefinements"),
    "search_result_views": count_field("ga:searchResultViews"),
}
_TREND_LIST_FIELDS = {
    "list_name": Field("ga:productListName"),
    "revenue_per_purchase": number_field("ga:productRevenuePerPurchase"),
    "unique_purchases": count_field("ga:uniquePurchases"),
}


def _load_report(
    data_dir: DataDir,
    run: Run,
    target: LoadTarget,
    report: tuple[str, Mapping[str, Field]],
    transform: Callable[[DataFrame], DataFrame],
    days: DateRange,
    withdrawals: bool,
) -> DataFrame:
    """Overwrite each date and view covered by a pending request with its transformed rows."""
    spark, (report_name, fields) = target.audit.spark, report
    typed_path = run.path(spark, f"typed_feeds/{report_name}_report")
    typed_table = Table(
        spark, typed_path, partition_by_month("report_date"), sort_by=("date",)
    )

    def read_pages(inputs: DataDir) -> DataFrame:
        return read_table(spark, inputs, "report_pages").filter(
            F.col("report_name") == report_name
        )

    def parse_rows(pages: DataFrame) -> DataFrame:
        return report_rows(pages, {"date": REPORT_DATE_FIELD, **fields}).filter(
            "date IS NOT NULL"
        )

    def transform_rows(rows: DataFrame) -> DataFrame:
        return transform(
            rows.selectExpr(f"date AS {target.date_column}", "view_name", *fields)
        )

    def publish(rows: DataFrame, affected_keys: DataFrame, mode: Mode) -> None:
        """Overwrite the dates and views in `affected_keys` with the matching transformed `rows`."""
        date_range = DateRange(*affected_keys.agg(F.min("date"), F.max("date")).first())
        affected_rows = rows.filter(date_range.holds()).join(
            affected_keys, _REPLACE_KEYS, "left_semi"
        )
        keys = [target.date_column, "view_name"]
        target.replace_slices(
            transform_rows(affected_rows),
            keys,
            mode,
            also_clear=affected_keys.toDF(*keys),
        )

    def load_pages(pages: DataFrame) -> None:
        latest_pages = get_latest_complete_pages(pages)
        rows = staged(parse_rows(latest_pages), "report-rows")
        typed_table.replace_slices(rows, REQUEST_KEYS, also_clear=latest_pages)
        publish(
            typed_table.read(rows.schema),
            rows.select(_REPLACE_KEYS).distinct(),
            Mode.REPLACE,
        )

    def rebuild(date_filter: Callable[[str], Column], mode: Mode) -> None:
        """Rebuild the dates matching `date_filter` from the current input, dropping old rows."""
        in_scope = date_filter("report_date")
        rows = staged(
            parse_rows(
                get_latest_complete_pages(read_pages(data_dir).filter(in_scope))
            ),
            "report-rows",
        )
        existing_rows = target.table.read(
            transform_rows(rows).schema, date_filter(target.date_column)
        )
        source_keys = rows.union(typed_table.read(rows.schema, in_scope)).select(
            _REPLACE_KEYS
        )
        affected_keys = source_keys.union(
            existing_rows.select(target.date_column, "view_name")
        ).distinct()
        # Update the typed table last: a restarted run needs its old rows to find the affected slices.
        publish(
            rows.union(typed_table.read(rows.schema, ~in_scope)),
            staged(affected_keys, "slices"),
            mode,
        )
        typed_table.replace_where(rows, in_scope)

    with target.failures_logged(Mode.RELOAD if run.mending.reload else Mode.REPLACE):
        pages = read_pages(data_dir)
        ledger = run.ledger(
            spark, target.job, "report_pages", _report_date_expr(report_name)
        )
        typed_table.prepare()
        if run.mending.reload:
            rebuild(run.mending.reload.holds, Mode.RELOAD)
        elif days != ALL_DAYS:
            load_pages(pages.filter(days.holds("report_date")))
        else:
            for new_inputs in ledger.arrivals(data_dir):
                load_pages(filter_to_matching_requests(pages, read_pages(new_inputs)))
        for affected_days in ledger.departures(data_dir) if withdrawals else ():
            rebuild(partial(is_one_of, days=affected_days), Mode.CORRECTION)
        return target.table.read(transform_rows(parse_rows(pages)).schema)


def _report_date_expr(report_name: str) -> str:
    return f"if(report_name = '{report_name}', report_date, NULL)"


def traffic_sources_from_reports(
    spark: SparkSession,
    data_dir: DataDir,
    run: Run = AD_HOC_RUN,
    days: DateRange = ALL_DAYS,
    withdrawals: bool = False,
) -> DataFrame:
    """Load traffic by source, device and operating system from landed reports."""
    target = run.target(spark, "traffic_sources_from_reports", partition_by_day())
    report = "traffic_sources", _TRAFFIC_SOURCE_FIELDS
    return _load_report(
        data_dir, run, target, report, tidy_traffic_sources, days, withdrawals
    )


def page_type_views_from_reports(
    spark: SparkSession,
    data_dir: DataDir,
    run: Run = AD_HOC_RUN,
    days: DateRange = ALL_DAYS,
    rules: Rules = PAGE_RULES,
    withdrawals: bool = False,
) -> DataFrame:
    """Load page views by page type and key from landed reports.

    A reported day is overwritten even if none of its paths matches a page type any more.
    """
    target = run.target(spark, "page_type_views_from_reports", partition_by_day())
    aggregate_by_type = partial(
        sum_by_page_type, path="page_path", rules=rules, measures=VIEW_COUNT_METRICS
    )
    report = "page_paths", _PAGE_PATH_FIELDS
    return _load_report(
        data_dir, run, target, report, aggregate_by_type, days, withdrawals
    )


def site_search_from_reports(
    spark: SparkSession,
    data_dir: DataDir,
    run: Run = AD_HOC_RUN,
    days: DateRange = ALL_DAYS,
    withdrawals: bool = False,
) -> DataFrame:
    """Load daily site-search metrics from landed reports."""
    partitioning = partition_by_month("search_date")
    target = run.target(
        spark, "site_search_from_reports", partitioning, date_column="search_date"
    )
    report = "site_search", _SITE_SEARCH_FIELDS
    return _load_report(data_dir, run, target, report, lambda df: df, days, withdrawals)


def trend_list_sales_from_reports(
    spark: SparkSession,
    data_dir: DataDir,
    run: Run = AD_HOC_RUN,
    days: DateRange = ALL_DAYS,
    withdrawals: bool = False,
) -> DataFrame:
    """Load the purchases attributed to trend lists from landed reports."""
    target = run.target(spark, "trend_list_sales_from_reports", partition_by_month())
    report = "trend_lists", _TREND_LIST_FIELDS
    return _load_report(
        data_dir, run, target, report, tidy_list_names, days, withdrawals
    )
