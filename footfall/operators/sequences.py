"""Order-dependent operators over hits: next page view, funnel depth and as-of join.

Hits are only compared within a single visitor's slot, which holds at most a few hundred rows. State
is propagated across slot boundaries through one summary row per slot, so even a heavily skewed
visitor is distributed across all tasks.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.hits import IS_PAGEVIEW, VISITOR_KEY
from footfall.operators.sessions import (
    SESSION_KEY,
    SESSION_GAP,
    SLOT_KEY,
    FirstHit,
    build_session_slots,
)
from footfall.operators.shaping import union_by_name
from footfall.operators.slots import (
    preceding_rows_window,
    assign_ordering_slots,
    with_previous_value,
)


def pageview_steps(hits: DataFrame, value: Column) -> DataFrame:
    """Return one row per page view with `SESSION_KEY`, `hit_id`, `value` and `next_value`.

    `next_value` is the `value` of the session's next page view. `is_entrance` and `is_exit` flag a
    session's first and last page view. Other hit types extend a session but never count as a step.
    """
    slotted_hits = assign_ordering_slots(
        hits, "hit_type", value.alias("value"), length=SESSION_GAP
    )

    first_pageview = FirstHit("head", IS_PAGEVIEW, {"value": "value"})
    session_window = Window.partitionBy(*SESSION_KEY).orderBy("slot")
    slots = (
        build_session_slots(slotted_hits, first_pageview.earliest())
        .filter("head IS NOT NULL")
        .select(
            *SLOT_KEY,
            "session",
            F.row_number().over(session_window).alias("slot_no"),
            F.lead(F.struct("head.value")).over(session_window).alias("in_next_slot"),
        )
    )

    slot_window = Window.partitionBy(*SLOT_KEY).orderBy("ts", "hit_id")
    pageviews = slotted_hits.filter(IS_PAGEVIEW).select(
        *SLOT_KEY,
        "hit_id",
        "value",
        F.row_number().over(slot_window).alias("view_no"),
        F.lead(F.struct("value")).over(slot_window).alias("in_this_slot"),
    )
    return pageviews.join(slots, list(SLOT_KEY)).selectExpr(
        *SESSION_KEY,
        "hit_id",
        "value",
        "coalesce(in_this_slot, in_next_slot).value AS next_value",
        "slot_no = 1 AND view_no = 1 AS is_entrance",
        "in_this_slot IS NULL AND in_next_slot IS NULL AS is_exit",
    )


def funnel_depth(hits: DataFrame, steps: Sequence[Column]) -> DataFrame:
    """Return one row per `SESSION_KEY` with `depth`, the number of `steps` completed in order.

    Slots are processed independently, without knowing the session's depth so far. Each slot
    therefore computes, per step, the minimum starting depth from which its hits reach that step.
    A step is reached in the first slot whose preceding slots have attained that depth.
    """
    slotted_hits = assign_ordering_slots(
        hits, F.array(*steps).alias("meets"), length=SESSION_GAP
    )
    step_hits = slotted_hits.filter(F.array_contains("meets", True))
    preceding_hits = preceding_rows_window(SLOT_KEY, ["ts", "hit_id"])
    min_depth_cols = [f"needs_{index}" for index in range(len(steps))]
    for index, name in enumerate(min_depth_cols):
        min_depth = F.lit(index)
        if index:
            min_depth = F.least(
                min_depth, F.min(min_depth_cols[index - 1]).over(preceding_hits)
            )
        step_hits = step_hits.withColumn(name, F.when(F.get("meets", index), min_depth))

    all_hits = union_by_name(
        [slotted_hits.select(*SLOT_KEY, "ts", "hit_id"), step_hits]
    )
    slots = build_session_slots(
        all_hits, *(F.min(name).alias(name) for name in min_depth_cols)
    )
    slots = slots.withColumn("depth", F.lit(0))
    start_depth = F.coalesce(
        F.max("depth").over(preceding_rows_window(SESSION_KEY, ["slot"])), F.lit(0)
    )
    for index, name in enumerate(min_depth_cols):
        reached_depth = F.when(F.col(name) <= start_depth, index + 1)
        slots = slots.withColumn("depth", F.coalesce(reached_depth, "depth"))
    return slots.groupBy(*SESSION_KEY).agg(F.max("depth").alias("depth"))


def asof_join(
    hits: DataFrame, candidates: DataFrame, tolerance: dt.timedelta
) -> DataFrame:
    """As-of join each hit to its visitor's latest row in `candidates`, as the struct `match`.

    The match must be at or before the hit and at most `tolerance` older. Ties are broken by the
    highest `hit_id`. Unmatched hits are dropped and duplicates are removed. The join never fans
    out: each hit is paired with at most one candidate.
    """
    value_cols = [
        name
        for name in candidates.columns
        if name not in (*VISITOR_KEY, "ts", "hit_id")
    ]
    candidate = F.struct("ts", "hit_id", *value_cols).alias("offer")
    timeline = union_by_name(
        [hits, candidates.select(*VISITOR_KEY, "ts", "hit_id", candidate)]
    )
    timeline = timeline.distinct().withColumn("asks", F.col("offer").isNull())
    return (
        with_previous_value(timeline, VISITOR_KEY, ["ts", "asks", "hit_id"], "offer")
        .filter(
            F.col("asks") & (F.col("ts") <= F.col("previous.ts") + F.lit(tolerance))
        )
        .select(*hits.columns, F.col("previous").alias("match"))
    )
