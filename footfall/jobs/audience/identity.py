"""Identity resolution and bot detection for visitor IDs."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.dates import time_slot
from footfall.functions.text import NOT_SET, strip
from footfall.operators.graphs import connected_components
from footfall.operators.hits import deduplicate_hits
from footfall.operators.joins import join_skewed
from footfall.operators.payloads import expand_json_payload
from footfall.operators.report import build_report
from footfall.session import staged
from footfall.sources.hits import read_hits
from footfall.sources.tables import DataDir

# A visitor ID with more accounts than this, or an account with more visitor IDs, counts as shared.
SHARED_ID_THRESHOLD = 20


def extract_account_links(hits: DataFrame) -> DataFrame:
    """Return the distinct pairs of `user_id` and shop `account_id` found in cart payloads."""
    carts = expand_json_payload(hits.select("user_id", "payload"))
    return (
        carts.filter("account_id IS NOT NULL")
        .select("user_id", "account_id")
        .distinct()
    )


def stitch_visitors(
    spark: SparkSession, data_dir: DataDir, shared_above: int = SHARED_ID_THRESHOLD
) -> DataFrame:
    """Group visitor IDs into persons by transitively linking the shop accounts they signed in to.

    Shared IDs and accounts are excluded from linking. Each `person_id` is the smallest visitor ID
    in its group.
    """
    hits = read_hits(spark, data_dir)
    links = unshared_links = staged(extract_account_links(hits), "links")
    for id_col in ("user_id", "account_id"):
        shared_ids = links.groupBy(id_col).count().filter(F.col("count") > shared_above)
        unshared_links = join_skewed(unshared_links, shared_ids, [id_col], "left_anti")

    # Link each account's visitors to its smallest visitor ID to avoid generating every pair.
    min_user_id = F.min("user_id").over(Window.partitionBy("account_id"))
    edges = unshared_links.select(
        min_user_id.alias("a"), F.col("user_id").alias("b")
    ).filter("a != b")
    members = connected_components(staged(edges, "edges")).withColumnRenamed(
        "node", "user_id"
    )
    persons = members.groupBy("component").agg(
        F.min("user_id").alias("person_id"), F.count("*").alias("visitors")
    )
    return (
        hits.select("user_id")
        .distinct()
        .join(join_skewed(members, persons, ["component"]), "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(person_id, user_id) AS person_id",
            "coalesce(visitors, 1) AS visitors",
        )
    )


@dataclass(frozen=True)
class BotThresholds:
    """Upper limits on plausible human activity for a single visitor ID."""

    hits_per_minute: int = 30
    hits_per_day: int = 150
    hours_per_day: int = 14
    platforms: int = 6
    accounts: int = SHARED_ID_THRESHOLD


DEFAULT_BOT_THRESHOLDS = BotThresholds()


def flag_automated(
    hits: DataFrame, thresholds: BotThresholds = DEFAULT_BOT_THRESHOLDS
) -> DataFrame:
    """Return peak activity, exceeded thresholds (`reasons`) and `is_automated` per `user_id`.

    Hits are aggregated by minute, then by day, then by ID, so the high-volume IDs being detected
    never produce a skewed group.
    """
    os_name = F.lower(strip("os"))
    platform = F.when(os_name != NOT_SET, F.concat("view_name", F.lit("/"), os_name))
    minute = time_slot("ts", dt.timedelta(minutes=1))
    minute_counts = (
        deduplicate_hits(hits, "user_id", "date", minute.alias("minute"))
        .groupBy("user_id", "date", "minute")
        .count()
    )
    daily_activity = (
        minute_counts.repartition("user_id")
        .groupBy("user_id", "date")
        .agg(
            F.expr("sum(count) AS hits"),
            F.expr("max(count) AS busiest_minute"),
            F.expr("count(DISTINCT minute DIV 60) AS hours"),
        )
    )
    peak_activity = daily_activity.groupBy("user_id").agg(
        F.expr("sum(hits) AS hits"),
        F.expr("max(busiest_minute) AS hits_per_minute"),
        F.expr("max(hits) AS hits_per_day"),
        F.expr("max(hours) AS hours_per_day"),
    )
    platform_counts = hits.groupBy("user_id").agg(
        F.count_distinct(platform).alias("platforms")
    )
    account_counts = (
        extract_account_links(hits)
        .groupBy("user_id")
        .agg(F.count("*").alias("accounts"))
    )
    exceeded = (
        F.when(F.col(name) > limit, name) for name, limit in vars(thresholds).items()
    )
    return (
        peak_activity.join(platform_counts, "user_id")
        .join(account_counts, "user_id", "left")
        .fillna({"accounts": 0})
        .withColumn("reasons", F.concat_ws(",", *exceeded))
        .withColumn("is_automated", F.col("reasons") != "")
    )


def exclude_automated(hits: DataFrame, flags: DataFrame) -> DataFrame:
    """Filter out hits from IDs flagged by `flag_automated`. The result can feed any report."""
    automated_ids = staged(
        flags.filter("is_automated").select("user_id"), "automated-visitors"
    )
    return join_skewed(hits, automated_ids, ["user_id"], "left_anti")


def detect_automated_visitors(
    spark: SparkSession,
    data_dir: DataDir,
    thresholds: BotThresholds = DEFAULT_BOT_THRESHOLDS,
) -> DataFrame:
    """Flag crawlers, based on hit rate and active hours, and IDs shared by many people."""
    return flag_automated(read_hits(spark, data_dir), thresholds)


def human_audience_daily(
    spark: SparkSession,
    data_dir: DataDir,
    thresholds: BotThresholds = DEFAULT_BOT_THRESHOLDS,
) -> DataFrame:
    """Count daily users, sessions and page views per view, excluding crawlers and shared IDs."""
    hits = read_hits(spark, data_dir)
    human_hits = exclude_automated(hits, flag_automated(hits, thresholds))
    return build_report(
        human_hits, ["date", "view_name"], ["users", "sessions", "page_views"]
    )
