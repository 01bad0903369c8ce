"""Attribution of purchases to marketing channels.

These jobs sort sessions within each visitor. Sessions are more than 30 minutes apart, so even the
most active visitor id has at most 50 per day.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.numbers import to_money, ratio
from footfall.functions.text import NOT_SET, fill_not_set
from footfall.operators.hits import VISITOR_KEY
from footfall.operators.markov import compute_removal_probabilities
from footfall.operators.sessions import get_entry_hits, summarize_sessions
from footfall.session import staged
from footfall.sources.hits import read_hits
from footfall.sources.tables import DataDir

# Markov chain states. Mediums are prefixed to avoid collisions with the other three states.
_START = "start"
_WON = "won"
_LOST = "lost"
_MEDIUM = "medium:"


def channel_revenue_attribution(
    spark: SparkSession,
    data_dir: DataDir,
    lookback: dt.timedelta = dt.timedelta(days=30),
) -> DataFrame:
    """Attribute revenue to sources using first-touch, last-touch and linear models.

    A converting session's touchpoints are the visitor's sessions that started within `lookback`
    of it. To avoid joining purchases to touchpoints, a trailing window computes the revenue share
    per touchpoint and a leading window sums the shares attributed to each session.
    """
    sessions = summarize_sessions(
        read_hits(spark, data_dir),
        get_entry_hits("source", "medium"),
        ["purchase_hits", "revenue"],
    ).fillna(NOT_SET, ["source", "medium"])
    visitor_window = f"PARTITION BY {', '.join(VISITOR_KEY)} ORDER BY start_ts"
    interval = f"INTERVAL '{lookback.total_seconds():f}' SECOND"
    trailing_window = (
        f"OVER ({visitor_window} RANGE BETWEEN {interval} PRECEDING AND CURRENT ROW)"
    )
    leading_window = (
        f"OVER ({visitor_window} RANGE BETWEEN CURRENT ROW AND {interval} FOLLOWING)"
    )
    attributed_sessions = sessions.selectExpr(
        "*",
        f"double(revenue) / count(*) {trailing_window} AS share",
        f"if(purchase_hits > 0, first(struct(source, medium)) {trailing_window}, NULL) AS first_touch",
    ).selectExpr(
        "*",
        f"count_if(purchase_hits > 0) {leading_window} AS touches",
        f"sum(share) {leading_window} AS owed",
    )
    credits = attributed_sessions.filter("touches > 0").selectExpr(
        "view_name",
        """
        stack(2,
            struct(source, medium), touches, NULL, revenue, owed,
            first_touch, NULL, revenue, NULL, NULL
        ) AS (channel, touches, as_first, as_last, owed)
        """,
    )
    credits = credits.filter("channel IS NOT NULL")
    return credits.groupBy("view_name", "channel.source", "channel.medium").agg(
        F.sum("touches").alias("touches"),
        to_money(F.sum("as_first")).alias("first_touch_revenue"),
        to_money(F.sum("as_last")).alias("last_touch_revenue"),
        F.sum("owed").alias("linear_revenue"),
    )


def count_journey_transitions(sessions: DataFrame) -> DataFrame:
    """Count transitions from each `origin` to each `state` across all journeys, as `moves`.

    A journey runs from the start state through the mediums of its sessions. It ends as won at a
    purchase, after which a new journey begins, or as lost if the visitor has no later session.
    """
    visitor_window = Window.partitionBy(*VISITOR_KEY).orderBy("start_ts")
    state = F.concat(F.lit(_MEDIUM), fill_not_set("medium"))
    has_purchase = F.col("purchase_hits") > 0
    is_last = F.lead("start_ts").over(visitor_window).isNull()
    steps = sessions.select(
        F.coalesce(
            F.lag(F.when(~has_purchase, state)).over(visitor_window), F.lit(_START)
        ).alias("origin"),
        state.alias("state"),
        F.when(has_purchase, _WON).when(is_last, _LOST).alias("ending"),
    )
    return (
        steps.selectExpr("stack(2, origin, state, state, ending) AS (origin, state)")
        .filter("state IS NOT NULL")
        .groupBy("origin", "state")
        .agg(F.count("*").alias("moves"))
    )


def channel_removal_effects(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the share of conversion probability that remains when each medium is removed."""
    hits = read_hits(spark, data_dir)
    sessions = summarize_sessions(hits, get_entry_hits("medium"), ["purchase_hits"])
    transitions = staged(count_journey_transitions(sessions), "moves")
    medium_transitions = transitions.filter(F.col("state").startswith(_MEDIUM))
    return (
        medium_transitions.groupBy("state")
        .agg(F.sum("moves").alias("sessions"))
        .join(compute_removal_probabilities(transitions, _START, _WON), "state")
        .select(
            F.substr("state", F.lit(len(_MEDIUM) + 1)).alias("medium"),
            "sessions",
            F.col("base").alias("base_probability"),
            F.col("without").alias("removed_probability"),
            ratio("without", "base").alias("retained_share"),
        )
    )
