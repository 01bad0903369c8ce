"""New and returning visitors, weekly retention and monthly stickiness."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.dates import month_start, week_start
from footfall.functions.text import fill_not_set
from footfall.operators.hits import IS_PAGEVIEW, VISITOR_KEY, deduplicate_hits
from footfall.operators.shaping import derive_rates
from footfall.sources.hits import read_hits
from footfall.sources.tables import DataDir


def new_users_daily(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count new and returning users per day and view, based on the date of their first page view."""
    visitor_days = (
        read_hits(spark, data_dir)
        .filter(IS_PAGEVIEW)
        .select(*VISITOR_KEY, "date")
        .distinct()
    )
    return (
        visitor_days.withColumn(
            "first_date", F.min("date").over(Window.partitionBy(*VISITOR_KEY))
        )
        .groupBy("date", "view_name")
        .agg(
            F.expr("count(*) AS users"),
            F.expr("count_if(date = first_date) AS new_users"),
            F.expr("count_if(date > first_date) AS returning_users"),
        )
    )


def retention_cohorts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute weekly retention for cohorts of visitors grouped by the week of their first visit."""
    visitor_weeks = (
        read_hits(spark, data_dir)
        .select(*VISITOR_KEY, week_start("date").alias("week"))
        .distinct()
    )
    weekly_active = (
        visitor_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy(*VISITOR_KEY))
        )
        .withColumn("week_no", F.expr("int(datediff(week, cohort_week) DIV 7)"))
        .groupBy("view_name", "cohort_week", "week_no")
        .agg(F.count("*").alias("active_users"))
    )
    cohort_window = Window.partitionBy("view_name", "cohort_week").orderBy("week_no")
    with_cohort_size = weekly_active.select(
        "view_name",
        "cohort_week",
        "week_no",
        F.first("active_users").over(cohort_window).alias("cohort_users"),
        "active_users",
    )
    return derive_rates(
        with_cohort_size, {"retention": ("active_users", "cohort_users")}
    )


def audience_rollup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute monthly users and days per user by view and device, with distinct-user subtotals.

    Each user's active days in a month are encoded as a bitmask that can be merged across views
    and devices, so the four grouping sets are expanded from user-months rather than from hits.
    """
    hits = deduplicate_hits(
        read_hits(spark, data_dir),
        *VISITOR_KEY,
        "date",
        fill_not_set("device").alias("device")
    )
    user_months = hits.groupBy(
        month_start("date").alias("month"), *VISITOR_KEY, "device"
    ).agg(
        F.expr("count(*) AS hits"), F.expr("bit_or(shiftleft(1L, day(date))) AS days")
    )
    levels = [["view_name", "device"], ["view_name"], ["device"], []]
    per_user = user_months.groupingSets(
        [["month", "user_id", *level] for level in levels],
        "month",
        *VISITOR_KEY,
        "device"
    ).agg(
        F.expr(
            "elt(int(grouping_id()) + 1, 'view_device', 'view', 'device', 'total') AS level"
        ),
        F.expr("sum(hits) AS hits"),
        F.expr("bit_count(bit_or(days)) AS days"),
    )
    totals = per_user.groupBy("month", "level", "view_name", "device").agg(
        F.expr("sum(hits) AS hits"),
        F.expr("count(*) AS users"),
        F.expr("sum(days) AS user_days"),
    )
    return derive_rates(totals, {"days_per_user": ("user_days", "users")})
