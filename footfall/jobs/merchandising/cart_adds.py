"""Attribute cart adds to the page where they occurred and to its referrer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import ALL_DAYS, DateRange
from footfall.functions.text import contains_any, split_part_at
from footfall.functions.urls import percent_decode, without_origin
from footfall.operators.hits import deduplicate_hits
from footfall.operators.page_rules import CART_RULES, DELIMITED_CART_RULES, Rules
from footfall.operators.pages import (
    with_matching_rule,
    with_page_types,
    with_referrer_type,
)
from footfall.operators.payloads import (
    CART_FIELDS,
    expand_delimited_payload,
    expand_json_payload,
)
from footfall.operators.report import build_report
from footfall.operators.shaping import cut_text
from footfall.plans.catch_up import catch_up
from footfall.plans.run import AD_HOC_RUN, Run
from footfall.sinks.layouts import partition_by_day
from footfall.sources.hits import read_hits
from footfall.sources.tables import DataDir

_COLUMN_WIDTHS = {"page_key": 145, "referrer": 145}

# Legacy payload only: path prefixes with a fixed page key, and referrers keyed by category.
_WHOLE_PAGE_KEYS = {
    "search/?": "search",
    "cart/": "cart",
    "landing-page/": "landing-page",
}
_CATEGORY_REFERRERS = ("search/category", "/main/")


def _count_hits_per_payload(hits: DataFrame) -> DataFrame:
    has_payload = F.expr("payload IS NOT NULL")
    return build_report(hits, ["date", "view_name", "payload"], ["hits"], [has_payload])


def attribute_cart_adds(hits: DataFrame, rules: Rules = CART_RULES) -> DataFrame:
    """Return one row per day, view, JSON payload and matching page rule, with its referrer."""
    cart_adds = with_referrer_type(
        expand_json_payload(_count_hits_per_payload(hits)), "referrer_url", rules
    )
    attributed = with_page_types(
        cart_adds, "page_url", rules, keep_sign_in=True
    ).selectExpr(
        "date",
        "view_name",
        "page_type",
        "page_key",
        "referrer_type",
        "referrer_key AS referrer",
        "account_id",
        "cart_id",
        "variant_id",
        "hits",
    )
    return cut_text(attributed, _COLUMN_WIDTHS)


def expand_cart_payloads(
    spark: SparkSession, data_dir: DataDir, days: DateRange = ALL_DAYS
) -> DataFrame:
    """Parse each hit's JSON cart payload into typed columns, dropping malformed payloads."""
    return deduplicate_hits(
        expand_json_payload(read_hits(spark, data_dir, days)), *CART_FIELDS
    )


def classify_referrers(
    spark: SparkSession, data_dir: DataDir, rules: Rules = CART_RULES
) -> DataFrame:
    """Assign a single type and key to each distinct cart-add referrer URL, based on `rules`."""
    cart_adds = expand_json_payload(read_hits(spark, data_dir).select("payload"))
    return with_referrer_type(
        cart_adds.select("referrer_url").distinct(), "referrer_url", rules
    )


def cart_add_attribution(
    spark: SparkSession,
    data_dir: DataDir,
    run: Run = AD_HOC_RUN,
    rules: Rules = CART_RULES,
) -> DataFrame:
    """Incrementally load cart adds with their page type and referrer type."""

    def build(days: DateRange) -> DataFrame:
        return attribute_cart_adds(read_hits(spark, data_dir, days), rules)

    return catch_up(
        run.target(spark, "cart_add_attribution", partition_by_day()),
        build,
        run.settled,
    )


def cart_add_attribution_delimited(
    spark: SparkSession,
    data_dir: DataDir,
    days: DateRange = ALL_DAYS,
    rules: Rules = DELIMITED_CART_RULES,
) -> DataFrame:
    """Attribute cart adds from clients that still send the legacy semicolon-delimited payload."""
    cart_adds = (
        expand_delimited_payload(
            _count_hits_per_payload(read_hits(spark, data_dir, days))
        )
        .withColumn("page", without_origin(percent_decode("page_url")))
        .withColumn("referrer_url", percent_decode("referrer_url"))
    )
    page = F.col("page")
    fixed_page_keys = (
        F.when(page.startswith(prefix), key) for prefix, key in _WHOLE_PAGE_KEYS.items()
    )
    is_category_referrer = contains_any("referrer_url", _CATEGORY_REFERRERS)
    section = split_part_at(
        without_origin("referrer_url"),
        "/",
        F.when(is_category_referrer, 1).otherwise(0),
    )
    has_section = (section != "") & ~section.startswith("?")
    return with_matching_rule(cart_adds, "page_url", rules).select(
        "date",
        "view_name",
        "rule.page_type",
        F.coalesce(*fixed_page_keys, split_part_at(page, "/", 1)).alias("page_key"),
        F.when(has_section, section).otherwise("homepage").alias("referrer"),
        "account_id",
        "variant_id",
        "cart_id",
        "hits",
    )
