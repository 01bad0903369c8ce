"""Approximate audience metrics with known error bounds, computed from sketches and samples."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.dates import DateRange, month_start
from footfall.operators.hits import IS_PAGEVIEW, deduplicate_hits
from footfall.operators.report import build_report
from footfall.operators.sessions import summarize_sessions
from footfall.plans.run import AD_HOC_RUN, Run
from footfall.session import staged
from footfall.sinks.audit import Mode
from footfall.sinks.layouts import partition_by_month
from footfall.sources.hits import read_hits
from footfall.sources.tables import DataDir

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
_SKETCH_PRECISION = 14
_SKETCH_SCHEMA = "date date, view_name string, sketch binary"
_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
_SAMPLE_BUCKETS = 1_000_000


def daily_user_sketches(hits: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of user IDs for each day and view."""
    sketch = F.hll_sketch_agg("user_id", _SKETCH_PRECISION)
    return hits.groupBy("date", "view_name").agg(sketch.alias("sketch"))


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, month-to-date and 30-day users by merging the trailing 31 daily sketches."""
    exploded = sketches.selectExpr("*", "explode(sequence(0, 30)) AS age").withColumn(
        "date", F.date_add("date", "age")
    )
    windows = {
        "daily_users": "age = 0",
        "mtd_users": "age < day(date)",
        "users_30d": "age < 30",
    }
    estimates = (
        F.expr(
            f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE {condition})) AS {name}"
        )
        for name, condition in windows.items()
    )
    return (
        exploded.groupBy("date", "view_name").agg(*estimates).filter("daily_users > 0")
    )


def approx_active_users(
    spark: SparkSession, data_dir: DataDir, run: Run = AD_HOC_RUN
) -> DataFrame:
    """Merge new hits into the stored daily sketches and estimate active users from them.

    Adding a user to a sketch is idempotent, so late and duplicate hits are safe to merge.
    """
    run = run.located(spark)
    target = run.target(
        spark, "approx_active_users", partition_by_month(), table="user_sketches"
    )
    schema = StructType.fromDDL(_SKETCH_SCHEMA)
    keys = ["date", "view_name"]

    def build(days: DateRange) -> DataFrame:
        return daily_user_sketches(read_hits(spark, data_dir, days))

    if run.mending.reload:
        return estimate_active_users(target.reload(build, F.lit(True)))
    if run.mending.outdated:
        return estimate_active_users(target.follow(build, F.lit(True)))
    if run.mending.corrected:
        return estimate_active_users(target.correct(build, F.lit(True)))
    with target.failures_logged(Mode.UPDATE):
        for new_files in run.ledger(spark, target.job, "hits").arrivals(data_dir):
            updates = staged(
                daily_user_sketches(read_hits(spark, new_files)), "sketches"
            )
            combined = (
                target.table.read(schema)
                .join(updates, keys, "left_semi")
                .unionByName(updates)
            )
            merged = combined.groupBy(*keys).agg(
                F.hll_union_agg("sketch").alias("sketch")
            )
            target.replace_slices(staged(merged, "sketches"), keys, Mode.UPDATE)
    return estimate_active_users(target.table.read(schema))


def approx_session_quantiles(
    spark: SparkSession, data_dir: DataDir, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the p50, p90 and p99 session duration, in seconds, per month and view."""
    duration = F.expr("bigint(end_ts - start_ts)")
    quantiles = F.percentile_approx(
        duration, list(_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        summarize_sessions(read_hits(spark, data_dir))
        .groupBy(month_start("date").alias("month"), "view_name")
        .agg(F.count("*").alias("sessions"), quantiles.alias("quantiles"))
        .withColumns({name: F.get("quantiles", i) for i, name in enumerate(_QUANTILES)})
        .drop("quantiles")
    )


def approx_frequent_pages(
    spark: SparkSession, data_dir: DataDir, share: float = 0.005
) -> DataFrame:
    """Find the URLs that account for at least `share` of each view's page views.

    The result is approximate, but never includes URLs below half of `share`. It uses one
    frequent-items sketch per view instead of an exact count per URL. The sketch tracks 40 / share
    URLs, which keeps its error below a tenth of `share`.
    """
    pageviews = read_hits(spark, data_dir).filter(
        f"{IS_PAGEVIEW} AND page_path IS NOT NULL"
    )
    top_k_expr = (
        f"approx_top_k(page_path, {math.ceil(2 / share)}, {math.ceil(40 / share)})"
    )
    return (
        deduplicate_hits(pageviews, "view_name", "page_path")
        .groupBy("view_name")
        .agg(F.expr(top_k_expr).alias("top"), F.count("*").alias("total_page_views"))
        .selectExpr(
            "view_name", "inline(top) AS (page_path, page_views)", "total_page_views"
        )
        .filter(F.col("page_views") >= F.col("total_page_views") * (0.75 * share))
    )


def sample_visitors(hits: DataFrame, rate: float) -> DataFrame:
    """Return all hits for a `rate` fraction of visitors, sampled deterministically by hash."""
    if not 0 < rate <= 1:
        raise ValueError("the sampling rate must be above 0 and at most 1")
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(_SAMPLE_BUCKETS))
    return hits.filter(bucket < round(rate * _SAMPLE_BUCKETS))


def sampled_audience_report(
    spark: SparkSession, data_dir: DataDir, rate: float = 0.1
) -> DataFrame:
    """Estimate monthly users per view by scaling up a deterministic sample of visitors."""
    sample = sample_visitors(read_hits(spark, data_dir), rate)
    return build_report(sample, ["month", "view_name"], ["users"]).select(
        "month",
        "view_name",
        F.col("users").alias("sampled_users"),
        F.round(F.col("users") / rate).cast("bigint").alias("estimated_users"),
    )
