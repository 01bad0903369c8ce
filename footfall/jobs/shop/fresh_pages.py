"""Grocery page traffic, mapped to the category tree."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import DateRange
from footfall.functions.parsing import parse_digits
from footfall.functions.text import NOT_SET
from footfall.jobs.audience.presence import read_visitor_slots
from footfall.jobs.audience.profiles import read_first_pageviews
from footfall.jobs.content.pages import (
    KEY_WIDTH,
    VIEW_COUNT_METRICS,
    count_path_views,
    sum_by_page_type,
)
from footfall.operators.page_rules import CATEGORY_PREFIX, FRESH_PREFIX, GROCERY_RULES
from footfall.operators.pages import matches_any
from footfall.operators.sessions import get_entry_hits, summarize_sessions
from footfall.operators.shaping import cut_text, union_by_name
from footfall.plans.catch_up import catch_up
from footfall.plans.run import AD_HOC_RUN, Run
from footfall.settings import FRESH_ROOT_CATEGORY
from footfall.sinks.layouts import partition_by_month
from footfall.sources.catalog import Catalog
from footfall.sources.hits import read_hits
from footfall.sources.tables import DataDir

_CATEGORY_COLUMNS = ("cat_id", "parent_id", "root_id")


def build_grocery_pages(catalog: Catalog) -> DataFrame:
    """Map the `page_type` and `code` of grocery product, category and root pages to category ids.

    Each page has one row per position in the main tree and per supply root.
    """
    products = catalog.fresh_products()
    page_keys_expr = f"""
        stack(2, 'product', string(product_id), 'search', concat('{CATEGORY_PREFIX}', code))
        AS (page_type, code)
    """
    pages = (
        products.selectExpr(page_keys_expr, *_CATEGORY_COLUMNS, "supply_cat")
        .distinct()
        .drop("supply_cat")
    )
    root = catalog.root_categories().filter(F.col("code") == FRESH_ROOT_CATEGORY)
    return union_by_name([pages, root.withColumn("page_type", F.lit("main"))])


def _filter_grocery_pages(
    page_metrics: DataFrame, catalog: Catalog, extra_columns: Sequence[str]
) -> DataFrame:
    """Keep rows that match `build_grocery_pages`, plus promotions and lists marked as fresh."""
    product_id = parse_digits("page_key").cast("string")
    code = F.when(F.col("page_type") == "product", product_id).otherwise(
        F.col("page_key")
    )
    # Keys for the same product can differ by leading zeros; deduplicate after normalizing them.
    normalized = page_metrics.select(
        "date", "view_name", "page_type", code.alias("code"), *extra_columns
    ).distinct()
    return (
        normalized.join(build_grocery_pages(catalog), ["page_type", "code"], "left")
        .filter(f"cat_id IS NOT NULL OR startswith(page_type, '{FRESH_PREFIX}')")
        .select(*normalized.columns, *_CATEGORY_COLUMNS)
    )


def fresh_page_users(
    spark: SparkSession, data_dir: DataDir, run: Run = AD_HOC_RUN
) -> DataFrame:
    """Incrementally load daily grocery page views, and new users by the first page they viewed."""
    is_grocery_candidate = matches_any("page_path", GROCERY_RULES)

    def build(days: DateRange) -> DataFrame:
        first_views = read_first_pageviews(spark, data_dir, run, days)
        hits = read_hits(spark, data_dir, days)
        slots = read_visitor_slots(spark, data_dir, run, days)
        path_views = count_path_views(hits, [is_grocery_candidate], first_views, slots)
        metrics = [*VIEW_COUNT_METRICS, "new_users"]
        page_metrics = sum_by_page_type(path_views, "page_path", GROCERY_RULES, metrics)
        return _filter_grocery_pages(page_metrics, Catalog(spark, data_dir), metrics)

    return catch_up(
        run.target(spark, "fresh_page_users", partition_by_month()), build, run.settled
    )


def fresh_source_users(
    spark: SparkSession, data_dir: DataDir, run: Run = AD_HOC_RUN
) -> DataFrame:
    """Incrementally load new users whose first session landed on a grocery page, by source."""

    def build(days: DateRange) -> DataFrame:
        channel_columns = ["source", "medium"]
        entry_hits = get_entry_hits(
            "first_pageview_id", "landing_path", *channel_columns
        )
        first_views = read_first_pageviews(spark, data_dir, run, days)
        first_sessions = (
            summarize_sessions(read_hits(spark, data_dir, days), entry_hits)
            .join(first_views, "first_pageview_id", "left_semi")
            .fillna(NOT_SET, channel_columns)
            .withColumn("new_users", F.lit(1))
        )
        truncated = cut_text(first_sessions, {"source": KEY_WIDTH})
        page_metrics = sum_by_page_type(
            truncated, "landing_path", GROCERY_RULES, ["new_users"], channel_columns
        )
        return _filter_grocery_pages(
            page_metrics, Catalog(spark, data_dir), [*channel_columns, "new_users"]
        )

    return catch_up(
        run.target(spark, "fresh_source_users", partition_by_month()),
        build,
        run.settled,
    )
