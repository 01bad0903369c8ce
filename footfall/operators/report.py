"""Generic report builder: filter hits, group them by dimensions and aggregate metrics."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from footfall.functions.text import NOT_SET
from footfall.operators.filters import DimensionFilter
from footfall.operators.hits import VISITOR_KEY, may_have_duplicates
from footfall.operators.metrics import (
    COUNTED_ID_FACTS,
    DIMENSIONS,
    FACTS,
    NEW_USER_AT,
    SEQUENCE_FACTS,
    TEXT_DIMENSIONS,
    Term,
)
from footfall.operators.own_metrics import CustomMetric, resolve_metrics
from footfall.operators.sequences import pageview_steps
from footfall.operators.sessions import (
    ENTRY_COLUMNS,
    SESSION_GAP,
    SLOT_KEY,
    first_pageviews,
    build_slot_entry_lookup,
    summarize_slots,
)
from footfall.operators.shaping import union_by_name
from footfall.operators.slots import with_slot

Filter = DimensionFilter | Column

_SESSION_COLUMNS = {"session", NEW_USER_AT, *ENTRY_COLUMNS}


def build_report(
    hits: DataFrame,
    dimensions: Sequence[str],
    metrics: Sequence[str],
    filters: Sequence[Filter] = (),
    first_views: DataFrame | None = None,
    slots: DataFrame | None = None,
    own_metrics: Sequence[CustomMetric] = (),
) -> DataFrame:
    """Compute exact metrics by `dimensions`, dropping rows whose metrics are all zero or null.

    `dimensions` names entries of `DIMENSIONS`. `metrics` names built-in `METRICS` or custom metrics
    defined in `own_metrics`.

    Sessionization uses all of `hits`; `filters` only select which hits are aggregated. A dimension
    filter applies to the value shown in the report, including ``(not set)``, while a Column filter
    applies to the raw hit columns. `first_views` holds each visitor's `first_pageview_id` and is
    required for `new_users` when `hits` is not the full history. `slots` is the optional
    precomputed output of `summarize_slots`, which avoids scanning `hits` for sessionization.
    """
    if not metrics:
        raise ValueError("a report needs at least one metric")
    group_keys = _look_up(dimensions, DIMENSIONS, "dimension")
    measures = _look_up(metrics, resolve_metrics(own_metrics), "metric")
    columns = {
        name
        for term in (*group_keys.values(), *measures.values())
        for name in term.reads
    }
    custom_facts = {
        name: sql for term in measures.values() for name, sql in term.facts.items()
    }
    df = build_report_input(
        hits,
        columns.difference(SEQUENCE_FACTS),
        filters,
        first_views,
        slots,
        custom_facts,
    )
    if columns.intersection(SEQUENCE_FACTS):
        sequence_facts = pageview_steps(hits, F.col("search_term")).selectExpr(
            "hit_id AS pageview_id", "is_entrance", "is_exit", "next_value AS next_term"
        )
        pageviews = df.join(sequence_facts, "pageview_id")
        df = union_by_name([pageviews, df.filter("pageview_id IS NULL")])
    totals = df.groupBy(*_aliased_columns(group_keys)).agg(*_aliased_columns(measures))
    has_value = (
        f"`{metric.name}` {'!= 0' if isinstance(metric.dataType, NumericType) else 'IS NOT NULL'}"
        for metric in totals.schema[len(group_keys) :]
    )
    return totals.filter(" OR ".join(has_value))


def build_report_input(
    hits: DataFrame,
    columns: Collection[str],
    filters: Sequence[Filter] = (),
    first_views: DataFrame | None = None,
    slots: DataFrame | None = None,
    custom_facts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the required `columns` (see `Term`) for the filtered hits, deduplicated as needed.

    Session columns are joined by time slot, which spreads a high-volume visitor's hits across many
    tasks. Sessionization is skipped if no session column is needed.
    """
    session_columns = _SESSION_COLUMNS.intersection(columns)
    slotted = with_slot(hits, SESSION_GAP)
    filtered, session_predicates = slotted, []
    for report_filter in filters:
        if isinstance(report_filter, Column):
            filtered = filtered.filter(report_filter)
            continue
        predicate, filter_columns = _resolve_filter(report_filter)
        if _SESSION_COLUMNS.isdisjoint(filter_columns):
            filtered = filtered.filter(predicate)
        else:
            session_columns.update(filter_columns)
            session_predicates.append(predicate)

    hit_columns = set(columns) - session_columns
    custom_facts = custom_facts or {}
    if not session_columns:
        return _select_hit_values(filtered, hit_columns, custom_facts)

    entry_columns = sorted(session_columns.intersection(ENTRY_COLUMNS))
    df = build_slot_entry_lookup(
        summarize_slots(hits, entry_columns) if slots is None else slots, entry_columns
    )
    if NEW_USER_AT in session_columns:
        first_view_ids = first_pageviews(hits) if first_views is None else first_views
        first_view_ids = first_view_ids.selectExpr(
            *VISITOR_KEY, f"first_pageview_id AS {NEW_USER_AT}"
        )
        df = df.join(first_view_ids, list(VISITOR_KEY), "left")
    if filtered is not slotted or not hit_columns.issubset(SLOT_KEY):
        df = _select_hit_values(
            filtered, hit_columns.union(SLOT_KEY), custom_facts
        ).join(df, list(SLOT_KEY))
    for predicate in session_predicates:
        df = df.filter(predicate)
    return df


def _resolve_filter(dim_filter: DimensionFilter) -> tuple[Column, tuple[str, ...]]:
    """Return a predicate on the dimension's displayed value, and the columns it reads."""
    if dim_filter.column in TEXT_DIMENSIONS:
        # Unlike a predicate on the coalesced value, this one can be pushed down to the scan.
        matches_not_set = F.col(dim_filter.column).isNull() & dim_filter.passes(
            F.lit(NOT_SET)
        )
        return dim_filter.passes() | matches_not_set, (dim_filter.column,)
    term = DIMENSIONS.get(
        dim_filter.column, Term(dim_filter.column, (dim_filter.column,))
    )
    return dim_filter.passes(term.column().cast("string")), term.reads


def _select_hit_values(
    hits: DataFrame, columns: set[str], custom_facts: Mapping[str, str]
) -> DataFrame:
    facts = {**FACTS, **custom_facts}
    projected = hits.selectExpr(
        *(f"{facts.get(name, name)} AS {name}" for name in sorted(columns))
    )
    needs_unique_hits = not columns.isdisjoint(
        {"hit_id", *COUNTED_ID_FACTS, *custom_facts}
    )
    if needs_unique_hits:
        return projected.distinct() if may_have_duplicates(hits) else projected
    # Distinct counts already ignore duplicates, so deduplicating only pays off before a join.
    return projected.distinct() if "slot" in columns else projected


def _look_up(
    names: Sequence[str], registry: Mapping[str, Term], kind: str
) -> dict[str, Term]:
    unknown = [name for name in names if name not in registry]
    if unknown:
        raise ValueError(
            f"unknown {kind} {', '.join(unknown)}; use {', '.join(sorted(registry))}"
        )
    return {name: registry[name] for name in names}


def _aliased_columns(terms: Mapping[str, Term]) -> list[Column]:
    return [term.column().alias(name) for name, term in terms.items()]
