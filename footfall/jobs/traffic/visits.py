"""Session tables and the purchase funnel."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import ALL_DAYS, DateRange
from footfall.operators.hits import IS_PAGEVIEW, IS_PURCHASE
from footfall.operators.sequences import funnel_depth
from footfall.operators.sessions import (
    TRAFFIC_SOURCE_COLUMNS,
    get_entry_hits,
    sessionize,
    summarize_sessions,
)
from footfall.sources.hits import read_hits
from footfall.sources.tables import DataDir

PURCHASE_STEPS = {
    "viewed_product": f"{IS_PAGEVIEW} AND contains(page_path, '/dkp-')",
    "added_to_cart": "hit_type = 'add_to_cart'",
    "viewed_cart": f"{IS_PAGEVIEW} AND contains(page_path, '/cart/')",
    "purchased": IS_PURCHASE,
}


def sessionize_hits(
    spark: SparkSession, data_dir: DataDir, days: DateRange = ALL_DAYS
) -> DataFrame:
    """Assign each hit a session and a position within that session."""
    return sessionize(read_hits(spark, data_dir, days))


def session_entry(
    spark: SparkSession, data_dir: DataDir, days: DateRange = ALL_DAYS
) -> DataFrame:
    """Return one row per session with its landing page, traffic source, length and revenue."""
    entry_columns = ("landing_path", *TRAFFIC_SOURCE_COLUMNS)
    metrics = ("hits", "page_views", "revenue")
    hits = read_hits(spark, data_dir, days)
    return summarize_sessions(
        hits, get_entry_hits("session_id", *entry_columns), metrics
    ).select(
        "session_id",
        "view_name",
        "user_id",
        "date",
        "start_ts",
        "end_ts",
        *entry_columns,
        *metrics,
    )


def purchase_funnel(
    spark: SparkSession,
    data_dir: DataDir,
    days: DateRange = ALL_DAYS,
    steps: Mapping[str, str] = PURCHASE_STEPS,
) -> DataFrame:
    """Count daily sessions at each ordered funnel step: product, add to cart, cart, purchase."""
    sessions = funnel_depth(
        read_hits(spark, data_dir, days), [*map(F.expr, steps.values())]
    )
    step_counts = (
        F.expr(f"count_if(depth > {i}) AS {name}") for i, name in enumerate(steps)
    )
    return sessions.groupBy("date", "view_name").agg(
        F.count("*").alias("sessions"), *step_counts
    )
