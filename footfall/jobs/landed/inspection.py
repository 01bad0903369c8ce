"""Inspect landed report pages: flatten values, validate fetches and list requests to retry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import ALL_DAYS, DateRange
from footfall.plans.run import AD_HOC_RUN, Run
from footfall.session import staged
from footfall.sources.report_pages import (
    FETCH_KEYS,
    REPORT_DATE_FIELD,
    REQUEST_KEYS,
    Field,
    count_field,
    get_latest_complete_fetches,
    get_latest_complete_pages,
    flatten_pages,
    summarize_fetches,
    number_field,
    report_rows,
)
from footfall.sources.tables import DataDir, read_table

# The main fields of each report type.
_OVERVIEW_FIELDS = {
    "date": REPORT_DATE_FIELD,
    "page_path": Field("ga:pagepath"),
    "source": Field("ga:source"),
    "list_name": Field("ga:productListName"),
    "page_views": count_field("ga:pageviews"),
    "sessions": count_field("ga:sessions"),
    "search_result_views": count_field("ga:searchResultViews"),
    "unique_purchases": count_field("ga:uniquePurchases"),
    "revenue_per_purchase": number_field("ga:productRevenuePerPurchase"),
}


def flatten_reports(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Flatten all parseable report pages into one row per value, paired with its header."""
    return flatten_pages(read_table(spark, data_dir, "report_pages"))


def validate_report_fetches(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Check each paginated fetch for completeness, and flag the one to load for each request."""
    fetches = staged(
        summarize_fetches(read_table(spark, data_dir, "report_pages")), "fetches"
    )
    latest_fetches = get_latest_complete_fetches(fetches).withColumn(
        "is_current", F.lit(True)
    )
    return fetches.join(latest_fetches, list(FETCH_KEYS), "left").fillna(
        {"is_current": False}
    )


def reports_to_fetch(
    spark: SparkSession,
    data_dir: DataDir,
    run: Run = AD_HOC_RUN,
    days: DateRange = ALL_DAYS,
) -> DataFrame:
    """Return the report requests that need to be fetched again, each with a `reason`.

    A report is expected for each view and day, from its earliest requested date through yesterday.
    A day is ``missing`` if it has no fetch, ``incomplete`` if no fetch is complete, and ``empty``
    if the complete fetches have no rows. It is ``outdated`` if the latest attempt is incomplete and
    an older fetch is still in use. Only response bodies within `days` are parsed.
    """
    pages = read_table(spark, data_dir, "report_pages")
    yesterday = run.days_ago(1)
    past_pages = pages.filter(F.col("report_date") <= yesterday)
    in_date_range = days.holds("report_date")
    date_spine = F.explode(F.sequence(F.min("report_date"), F.lit(yesterday)))
    expected_requests = past_pages.groupBy("report_name", "view_name").agg(
        date_spine.alias("report_date")
    )
    attempts = (
        summarize_fetches(past_pages.filter(in_date_range))
        .groupBy(*REQUEST_KEYS)
        .agg(
            F.count("*").alias("attempts"),
            F.max("fetched_at").alias("last_attempt_at"),
            F.expr("max(fetched_at) FILTER (WHERE is_complete) AS whole_at"),
            F.expr(
                "max(fetched_at) FILTER (WHERE is_complete AND report_rows > 0) AS in_use_at"
            ),
        )
    )
    reason = (
        F.when(F.isnull("attempts"), "missing")
        .when(F.isnull("whole_at"), "incomplete")
        .when(F.isnull("in_use_at"), "empty")
        .when(F.col("whole_at") < F.col("last_attempt_at"), "outdated")
    )
    return (
        expected_requests.filter(in_date_range)
        .join(attempts, list(REQUEST_KEYS), "left")
        .select(
            *REQUEST_KEYS,
            reason.alias("reason"),
            "attempts",
            "last_attempt_at",
            "in_use_at"
        )
        .filter("reason IS NOT NULL")
        .fillna({"attempts": 0})
    )


def union_reports(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Union the rows of the latest complete reports; fields missing from a report are null."""
    pages = get_latest_complete_pages(read_table(spark, data_dir, "report_pages"))
    return report_rows(pages, _OVERVIEW_FIELDS).drop("report_date")
