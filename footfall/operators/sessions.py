"""Sessionization: split a visitor's hits within a local day at inactivity gaps over 30 minutes.

The standard approach sorts each visitor's hits in a single task, so a crawler or a shared fallback
id causes skew and stragglers. Instead, time is bucketed into slots no longer than the session gap,
which guarantees that all hits in a slot belong to the same session. Hits are reduced to one row per
visitor and slot by a regular aggregation with map-side combine, and only those rows are sorted. A
visitor-day has at most 50 half-hour slots, regardless of its hit count.
"""

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.numbers import to_money
from footfall.operators.hits import (
    IS_PAGEVIEW,
    IS_PURCHASE,
    VISITOR_KEY,
    deduplicate_hits,
)
from footfall.operators.slots import assign_ordering_slots, with_slot

SESSION_GAP = dt.timedelta(minutes=30)

VISITOR_DAY_KEY = (*VISITOR_KEY, "date")
SLOT_KEY = (*VISITOR_DAY_KEY, "slot")
SESSION_KEY = (*VISITOR_DAY_KEY, "session")

_HAS_SLOT = " AND ".join(f"{name} IS NOT NULL" for name in SLOT_KEY)

TRAFFIC_SOURCE_COLUMNS = ("source", "medium", "campaign", "keyword", "ad_content")


@dataclass(frozen=True)
class FirstHit:
    """A set of session attributes, all taken from the first hit that matches a condition.

    `condition` is a SQL predicate on a hit. `fields` maps output column names to SQL expressions.
    """

    name: str
    condition: str
    fields: Mapping[str, str]

    def earliest(self) -> Column:
        """Return an aggregate selecting the first matching hit, as a struct sorted in hit order."""
        fields = ", ".join(f"{expr} AS {name}" for name, expr in self.fields.items())
        candidate = f"if({self.condition}, struct(ts, hit_id, {fields}), NULL)"
        return F.expr(f"min({candidate})").alias(self.name)


_ENTRY_HITS = (
    FirstHit("opening", "true", {"session_id": "hit_id"}),
    FirstHit("first_view", IS_PAGEVIEW, {"first_pageview_id": "hit_id"}),
    FirstHit(
        "landing",
        f"{IS_PAGEVIEW} AND page_path IS NOT NULL",
        {"landing_path": "page_path"},
    ),
    FirstHit(
        "origin", "source IS NOT NULL", {name: name for name in TRAFFIC_SOURCE_COLUMNS}
    ),
)
ENTRY_COLUMNS = tuple(name for hit in _ENTRY_HITS for name in hit.fields)


def get_entry_hits(*columns: str) -> list[FirstHit]:
    """Return the `FirstHit` specs for the given `ENTRY_COLUMNS`, pruned to those columns."""
    unknown = set(columns) - set(ENTRY_COLUMNS)
    if unknown:
        raise ValueError(
            f"not entry columns of a session: {', '.join(sorted(unknown))}"
        )
    pruned_hits = (
        FirstHit(
            hit.name,
            hit.condition,
            {k: v for k, v in hit.fields.items() if k in columns},
        )
        for hit in _ENTRY_HITS
    )
    return [hit for hit in pruned_hits if hit.fields]


def build_session_slots(
    slotted_hits: DataFrame, *aggregates: Column, gap: dt.timedelta = SESSION_GAP
) -> DataFrame:
    """Return one row per `SLOT_KEY` with `first_ts`, `last_ts`, `aggregates` and `session`.

    Slots must not be longer than `gap`. `session` is a unique session label that is unaffected by
    duplicate hits.
    """
    return _assign_slot_sessions(_aggregate_slots(slotted_hits, *aggregates), gap)


def _aggregate_slots(slotted_hits: DataFrame, *aggregates: Column) -> DataFrame:
    return slotted_hits.groupBy(*SLOT_KEY).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("hit_id").alias("least_hit_id"),
        *aggregates,
    )


def _assign_slot_sessions(slots: DataFrame, gap: dt.timedelta) -> DataFrame:
    day_window = Window.partitionBy(*VISITOR_DAY_KEY).orderBy("slot")
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within_gap = F.col("first_ts") <= F.lag("last_ts").over(day_window) + F.lit(gap)
    marked = slots.withColumn(
        "session", F.when(within_gap, None).otherwise(F.col("least_hit_id"))
    )
    filled = marked.withColumn(
        "session", F.last("session", ignorenulls=True).over(running_window)
    )
    return filled.drop("least_hit_id")


def summarize_slots(
    hits: DataFrame, columns: Sequence[str] = ENTRY_COLUMNS
) -> DataFrame:
    """Aggregate per `SLOT_KEY` the values needed to derive sessions and their entry `columns`.

    Every aggregate is a min or a max, so `merge_slots` can combine overlapping batches.
    """
    first_hit_aggs = (first_hit.earliest() for first_hit in get_entry_hits(*columns))
    return _aggregate_slots(with_slot(hits, SESSION_GAP), *first_hit_aggs)


def merge_slots(summaries: DataFrame) -> DataFrame:
    """Merge the slot summaries of multiple batches into one row per slot.

    Each batch adds at most 50 rows per visitor-day. Rows are repartitioned by visitor-day, so
    `build_slot_entry_lookup` can reuse the shuffle.
    """
    value_cols = (name for name in summaries.columns if name not in SLOT_KEY)
    aggregates = (
        (F.max if name == "last_ts" else F.min)(name).alias(name) for name in value_cols
    )
    return summaries.repartition(*VISITOR_DAY_KEY).groupBy(*SLOT_KEY).agg(*aggregates)


def build_slot_entry_lookup(slots: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Build a lookup from each `SLOT_KEY` to its `session` and that session's entry `columns`."""
    first_hits = get_entry_hits(*columns)
    session_window = Window.partitionBy(*SESSION_KEY)
    return (
        _assign_slot_sessions(slots, SESSION_GAP)
        .withColumns(
            {hit.name: F.min(hit.name).over(session_window) for hit in first_hits}
        )
        .select(*SLOT_KEY, "session", *_field_paths(first_hits))
    )


def _field_paths(first_hits: Sequence[FirstHit]) -> list[str]:
    return [f"{hit.name}.{field}" for hit in first_hits for field in hit.fields]


def _slot_totals(slotted_hits: DataFrame) -> DataFrame:
    """Compute counts and revenue per slot.

    These are the only aggregates sensitive to duplicates, so only they incur deduplication.
    """
    unique_hits = deduplicate_hits(
        slotted_hits,
        *SLOT_KEY,
        F.expr(f"{IS_PAGEVIEW} AS is_pageview"),
        F.expr(f"if({IS_PURCHASE}, coalesce(revenue, 0), NULL) AS paid"),
    )
    return unique_hits.groupBy(*SLOT_KEY).agg(
        F.count("*").alias("hits"),
        F.count_if("is_pageview").alias("page_views"),
        F.count("paid").alias("purchase_hits"),
        F.sum("paid").alias("revenue"),
    )


def summarize_sessions(
    hits: DataFrame,
    first_hits: Sequence[FirstHit] = (),
    totals: Sequence[str] = (),
    gap: dt.timedelta = SESSION_GAP,
) -> DataFrame:
    """Aggregate hits to one row per session.

    The output has `VISITOR_DAY_KEY`, `start_ts`, `end_ts`, the fields of `first_hits` and `totals`.
    Supported totals are `hits`, `page_views`, `purchase_hits` and `revenue`.
    """
    slotted_hits = with_slot(hits, gap)
    slots = _aggregate_slots(slotted_hits, *(hit.earliest() for hit in first_hits))
    if totals:
        purchases_only = set(totals) <= {"purchase_hits", "revenue"}
        hits_to_count = (
            slotted_hits.filter(IS_PURCHASE) if purchases_only else slotted_hits
        )
        slots = slots.join(_slot_totals(hits_to_count), list(SLOT_KEY), "left")
    sessions = (
        _assign_slot_sessions(slots, gap)
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("first_ts").alias("start_ts"),
            F.max("last_ts").alias("end_ts"),
            *(F.min(hit.name).alias(hit.name) for hit in first_hits),
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in totals),
        )
    )
    if "revenue" in totals:
        sessions = sessions.withColumn("revenue", to_money("revenue"))
    return sessions.select(
        *VISITOR_DAY_KEY, "start_ts", "end_ts", *_field_paths(first_hits), *totals
    )


def sessionize(hits: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per hit with its `session_id` and its 1-based position `hit_no`.

    `session_id` is the id of the session's first hit. `hit_no` is the hit's rank within its slot
    plus the number of hits in the session's earlier slots.
    """
    # Filter out null keys up front so that both sides of the join below reuse the same shuffle.
    keyed_hits = assign_ordering_slots(hits, length=gap).filter(_HAS_SLOT)
    slotted_hits = keyed_hits.repartition(*SLOT_KEY)
    (first_hit,) = get_entry_hits("session_id")
    session_window = Window.partitionBy(*SESSION_KEY).orderBy("slot")
    slots = build_session_slots(
        slotted_hits, first_hit.earliest(), F.count("*").alias("hits"), gap=gap
    ).select(
        *SLOT_KEY,
        F.first("opening.session_id").over(session_window).alias("session_id"),
        (F.sum("hits").over(session_window) - F.col("hits")).alias("hits_before"),
    )
    rank = F.row_number().over(Window.partitionBy(*SLOT_KEY).orderBy("ts", "hit_id"))
    return (
        slotted_hits.withColumn("rank", rank)
        .join(slots, list(SLOT_KEY))
        .selectExpr(
            "hit_id",
            "view_name",
            "user_id",
            "date",
            "session_id",
            "hits_before + rank AS hit_no",
        )
    )


def first_pageviews(hits: DataFrame) -> DataFrame:
    """Return each visitor's `first_pageview_id`, the page view that counts them as a new user."""
    (first_pageview,) = get_entry_hits("first_pageview_id")
    return (
        hits.filter(IS_PAGEVIEW)
        .groupBy(*VISITOR_KEY)
        .agg(first_pageview.earliest())
        .select(*VISITOR_KEY, *_field_paths([first_pageview]))
    )
