"""Jalali calendar table, and audience and sales metrics by Jalali month for business planning."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.dates import local_day, month_start
from footfall.functions.jalali import jalali_day, jalali_month, jalali_year
from footfall.functions.numbers import ratio
from footfall.operators.report import build_report
from footfall.sources.hits import read_hits
from footfall.sources.tables import DataDir


def build_calendar_table(bounds: DataFrame) -> DataFrame:
    """Return one row per day from `first_date` to `last_date`, with Gregorian and Jalali dates."""
    days = bounds.selectExpr(
        "explode(sequence(first_date, last_date, INTERVAL 1 DAY)) AS date"
    )
    date_parts = {
        "jalali_year": jalali_year("date"),
        "jalali_month": jalali_month("date"),
        "jalali_day": jalali_day("date"),
    }
    return days.withColumns(date_parts).withColumns(
        {
            "jalali_label": F.concat_ws("-", *date_parts),
            "month_start": month_start("date"),
            "jalali_month_start": F.expr("date_sub(date, jalali_day - 1)"),
        }
    )


def jalali_calendar(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the calendar table for every day from the first hit to the last."""
    bounds = read_hits(spark, data_dir).agg(
        local_day(F.min("ts")).alias("first_date"),
        local_day(F.max("ts")).alias("last_date"),
    )
    return build_calendar_table(bounds)


def jalali_month_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report users, sessions, sales and month-over-month user growth per Jalali month and view."""
    monthly_report = build_report(
        read_hits(spark, data_dir),
        ["jalali_year", "jalali_month", "view_name"],
        ["active_days", "users", "sessions", "transactions", "revenue"],
    )
    month_index = F.expr("jalali_year * 12 + jalali_month")
    prev_month_window = (
        Window.partitionBy("view_name").orderBy(month_index).rangeBetween(-1, -1)
    )
    return monthly_report.withColumn(
        "users_ratio", ratio("users", F.max("users").over(prev_month_window))
    )
