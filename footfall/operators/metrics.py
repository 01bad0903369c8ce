"""Spark SQL definitions of the built-in report dimensions and metrics."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.jalali import jalali_month, jalali_year
from footfall.functions.numbers import MONEY_TYPE
from footfall.functions.text import NOT_SET
from footfall.operators.hits import IS_PAGEVIEW, IS_PURCHASE
from footfall.operators.sessions import TRAFFIC_SOURCE_COLUMNS
from footfall.settings import NEW_CUSTOMER_GOAL_ID, ORDER_GOAL_ID


@dataclass(frozen=True)
class Term:
    """A dimension (scalar expression) or metric (aggregate expression) and its input columns.

    `reads` may list hit columns, `FACTS`, `SEQUENCE_FACTS`, session entry columns, the `session`
    id or `NEW_USER_AT`. A metric that counts or sums rows must read `hit_id` or one of
    `COUNTED_ID_FACTS`. `facts` defines additional derived columns as SQL over the hit columns.
    """

    sql: str
    reads: tuple[str, ...]
    then: Callable[[Column], Column] | None = None
    facts: Mapping[str, str] = field(default_factory=dict)

    def column(self) -> Column:
        """Return `sql` as a Column, applying the `then` transform if one is set."""
        value = F.expr(self.sql)
        return self.then(value) if self.then else value


# Column holding the id of the visitor's first-ever page view.
NEW_USER_AT = "new_user_at"

# Columns derived from a page view's position in its session, joined on `pageview_id`.
SEQUENCE_FACTS = ("is_entrance", "is_exit", "next_term")

_IS_SEARCH = f"{IS_PAGEVIEW} AND search_term IS NOT NULL"

# A fact is null for hits it does not apply to, so those rows are deduplicated before any shuffle.
COUNTED_ID_FACTS = {
    "pageview_id": f"if({IS_PAGEVIEW}, hit_id, NULL)",
    "event_id": "if(hit_type = 'event', hit_id, NULL)",
    "promo_view_id": "if(hit_type = 'promo_view', hit_id, NULL)",
    "promo_click_id": "if(hit_type = 'promo_click', hit_id, NULL)",
    "list_click_id": "if(hit_type = 'list_click', hit_id, NULL)",
    "cart_add_id": "if(hit_type = 'add_to_cart', hit_id, NULL)",
    "purchase_id": f"if({IS_PURCHASE}, hit_id, NULL)",
    "search_id": f"if({_IS_SEARCH}, hit_id, NULL)",
}
FACTS = {
    **COUNTED_ID_FACTS,
    "page": f"if({IS_PAGEVIEW}, struct(page_path), NULL)",
    "event": "if(hit_type = 'event', struct(event_category, event_action, event_label), NULL)",
    "term": f"if({_IS_SEARCH}, search_term, NULL)",
    "order_id": f"if({IS_PURCHASE}, transaction_id, NULL)",
    "bought_id": f"if({IS_PURCHASE}, product_id, NULL)",
    "paid": f"if({IS_PURCHASE}, revenue, NULL)",
    "ordered": f"array_contains(goal_ids, {ORDER_GOAL_ID}) IS TRUE",
    "became_customer": f"array_contains(goal_ids, {NEW_CUSTOMER_GOAL_ID}) IS TRUE",
}

PROMOTION_COLUMNS = ("promo_id", "promo_creative", "promo_name", "promo_position")
TEXT_DIMENSIONS = (
    *TRAFFIC_SOURCE_COLUMNS,
    *PROMOTION_COLUMNS,
    "landing_path",
    "device",
    "os",
    "page_path",
    "content_group",
    "event_category",
    "event_action",
    "event_label",
    "list_name",
    "search_term",
    "payload",
)

DIMENSIONS = {
    "date": Term("date", ("date",)),
    "month": Term("trunc(date, 'month')", ("date",)),
    "year": Term("year(date)", ("date",)),
    "jalali_year": Term("date", ("date",), then=jalali_year),
    "jalali_month": Term("date", ("date",), then=jalali_month),
    "view_name": Term("view_name", ("view_name",)),
    "hit_type": Term("hit_type", ("hit_type",)),
    "source_medium": Term(
        f"concat(coalesce(source, '{NOT_SET}'), ' / ', coalesce(medium, '{NOT_SET}'))",
        ("source", "medium"),
    ),
    **{
        name: Term(f"coalesce({name}, '{NOT_SET}')", (name,))
        for name in TEXT_DIMENSIONS
    },
}


def _count(fact: str) -> Term:
    return Term(f"count({fact})", (fact,))


def _count_distinct(*facts: str) -> Term:
    return Term(f"count(DISTINCT {', '.join(facts)})", facts)


def _filtered_metric(metric: Term, condition: str, *facts: str) -> Term:
    return Term(f"{metric.sql} FILTER (WHERE {condition})", metric.reads + facts)


def ratio_metric(numerator: Term, denominator: Term, scale: int = 1) -> Term:
    """Build the metric `scale * numerator / denominator`, which is null on division by zero."""
    return Term(
        f"try_divide({scale} * double({numerator.sql}), {denominator.sql})",
        numerator.reads + denominator.reads,
        facts={**numerator.facts, **denominator.facts},
    )


_SESSIONS = _count_distinct("session")
_PAGE_VIEWS = _count("pageview_id")

METRICS = {
    "users": _count_distinct("user_id"),
    "active_days": _count_distinct("date"),
    "sessions": _SESSIONS,
    "new_users": _filtered_metric(
        _PAGE_VIEWS, f"pageview_id = {NEW_USER_AT}", NEW_USER_AT
    ),
    "hits": _count("hit_id"),
    "page_views": _PAGE_VIEWS,
    "unique_page_views": _count_distinct("session", "page"),
    "entrances": _filtered_metric(_PAGE_VIEWS, "is_entrance", "is_entrance"),
    "exits": _filtered_metric(_PAGE_VIEWS, "is_exit", "is_exit"),
    "total_events": _count("event_id"),
    "unique_events": _count_distinct("session", "event"),
    "goal12_completions": _filtered_metric(_SESSIONS, "ordered", "ordered"),
    "goal18_completions": _filtered_metric(
        _SESSIONS, "became_customer", "became_customer"
    ),
    "transactions": _count_distinct("order_id"),
    "revenue": Term(
        f"CAST(coalesce(sum(paid), 0) AS {MONEY_TYPE})", ("purchase_id", "paid")
    ),
    "promo_views": _count("promo_view_id"),
    "promo_clicks": _count("promo_click_id"),
    "list_clicks": _count("list_click_id"),
    "adds_to_cart": _count("cart_add_id"),
    "unique_purchases": _count_distinct("order_id", "bought_id"),
    "search_result_views": _count("search_id"),
    "search_uniques": _count_distinct("session", "term"),
    "search_sessions": _filtered_metric(_SESSIONS, "term IS NOT NULL", "term"),
    "search_refinements": _filtered_metric(
        _PAGE_VIEWS, "next_term != term", "term", "next_term"
    ),
    "search_exits": _filtered_metric(
        _PAGE_VIEWS, "is_exit AND term IS NOT NULL", "term", "is_exit"
    ),
}
METRICS |= {
    "promo_ctr": ratio_metric(
        METRICS["promo_clicks"], METRICS["promo_views"], scale=100
    ),
    "revenue_per_purchase": ratio_metric(
        METRICS["revenue"], METRICS["unique_purchases"]
    ),
    "conversion_rate": ratio_metric(METRICS["goal12_completions"], METRICS["sessions"]),
}
