"""Classify URLs by page type and extract their page keys.

All rules are evaluated in one pass, within generated code and without a shuffle. The type and key
are then derived from the matched rule, which is embedded in the query plan as a literal.
"""

from dataclasses import asdict
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import ColumnOrName, as_column
from footfall.functions.text import substring_after, contains_any, split_part_at
from footfall.functions.urls import first_segment, query_as_path
from footfall.operators.page_rules import (
    AD_CLICK_PREFIX,
    CATEGORY_PREFIX,
    COMPARISON_PREFIX,
    FRESH_MARKER,
    FRESH_PREFIX,
    SIGN_IN_PATHS,
    KeySource,
    MatchType,
    PageRule,
    Rules,
)
from footfall.session import literal_records

OTHER_PAGE_TYPE = "other"

_RULE_SCHEMA = """
    pattern string, page_type string, key_from string, key string, match string,
    has_fresh_variant boolean, external boolean, name string, referrer_type string
"""


def _matches(url: Column, rule: PageRule) -> Column:
    if rule.match == MatchType.EQUALS:
        return url == rule.pattern
    if rule.match == MatchType.STARTS_WITH:
        return url.startswith(rule.pattern)
    return url.contains(rule.pattern)


def _rule_at(rules: Rules, index: ColumnOrName) -> Column:
    records = ({**asdict(rule), "name": rule.name or rule.pattern} for rule in rules)
    return F.get(literal_records(records, _RULE_SCHEMA), index)


def matches_any(url: ColumnOrName, rules: Rules) -> Column:
    """Return whether a raw URL matches any rule. Useful as a cheap filter before aggregation."""
    url = as_column(url)
    return reduce(or_, (_matches(url, rule) for rule in rules), F.lit(False))


def with_matching_rule(df: DataFrame, url: ColumnOrName, rules: Rules) -> DataFrame:
    """Explode to one row per rule that the raw URL matches, adding a `PageRule` struct as `rule`."""
    url = as_column(url)
    match_indices = F.array(
        *(F.when(_matches(url, rule), index) for index, rule in enumerate(rules))
    )
    matched = df.withColumn("rule", F.explode(match_indices)).filter("rule IS NOT NULL")
    return matched.withColumn("rule", _rule_at(rules, "rule"))


def _is_sign_in(url: ColumnOrName) -> Column:
    """Detect sign-in URLs, whose embedded redirect target would otherwise misclassify them."""
    return contains_any(query_as_path(url), SIGN_IN_PATHS)


def _page_type(url: ColumnOrName, rule: Column) -> Column:
    is_fresh = rule["has_fresh_variant"] & as_column(url).contains(FRESH_MARKER)
    return F.concat(F.when(is_fresh, FRESH_PREFIX).otherwise(""), rule["page_type"])


def _page_key(url: ColumnOrName, rule: Column) -> Column:
    path = query_as_path(url)
    pattern = rule["pattern"]
    source = rule["key_from"]
    suffix = substring_after(path, pattern)
    segment = first_segment(suffix)
    # The product id follows the first product marker, even if that marker is mid-segment.
    product_id = F.regexp_extract(
        substring_after(path, F.substring_index(pattern, "/", -1)), r"\A\d*", 0
    )
    is_category = (source == KeySource.CATEGORY_SEGMENT.value) & suffix.startswith(
        CATEGORY_PREFIX
    )
    is_product = (source == KeySource.PRODUCT_NUMBER.value) & ~path.startswith(
        COMPARISON_PREFIX
    )
    is_click = (source == KeySource.CLICK_SEGMENT.value) & suffix.startswith(
        AD_CLICK_PREFIX
    )
    return (
        F.when((source == KeySource.SEGMENT.value) | is_category, segment)
        .when(is_product, product_id)
        .when(is_click, split_part_at(suffix, "/", 1))
        .otherwise(rule["key"])
    )


def with_page_types(
    df: DataFrame, url: str, rules: Rules, keep_sign_in: bool = False
) -> DataFrame:
    """Explode to one row per matching rule, adding `page_rule`, `page_type` and `page_key`.

    Sign-in URLs are dropped, or kept with a null type and key if `keep_sign_in` is set.
    """
    internal_rules = tuple(rule for rule in rules if not rule.external)
    is_not_sign_in = ~_is_sign_in(url)
    rule = F.col("rule")
    page_columns = {
        "page_type": _page_type(url, rule),
        "page_key": _page_key(url, rule),
    }
    if keep_sign_in:
        page_columns = {
            name: F.when(is_not_sign_in, value) for name, value in page_columns.items()
        }
    else:
        df = df.filter(is_not_sign_in)
    return (
        with_matching_rule(df, url, internal_rules)
        .withColumns({"page_rule": rule["name"], **page_columns})
        .drop("rule")
    )


def main_page_type(url: ColumnOrName, rules: Rules) -> Column:
    """Return the URL's alphabetically first page type, or ``other`` if it has none."""
    url = as_column(url)
    is_fresh = url.contains(FRESH_MARKER)
    page_types = []
    for rule in rules:
        page_type = F.lit(rule.page_type)
        if rule.has_fresh_variant:
            page_type = F.when(is_fresh, FRESH_PREFIX + rule.page_type).otherwise(
                page_type
            )
        page_types.append(F.when(_matches(url, rule), page_type))
    return F.coalesce(
        F.when(~_is_sign_in(url), F.array_min(F.array(*page_types))),
        F.lit(OTHER_PAGE_TYPE),
    )


def with_referrer_type(df: DataFrame, url: str, rules: Rules) -> DataFrame:
    """Add `referrer_type` and `referrer_key` from the first rule that the URL matches.

    If that rule yields no key, the key falls back to the URL. If no rule matches, the type is
    ``other`` and the key is null.
    """
    raw_url, rule = F.col(url), F.col("rule")
    non_sign_in_url = F.when(~_is_sign_in(url), raw_url)
    match_indices = (
        F.when(
            _matches(raw_url if candidate.external else non_sign_in_url, candidate),
            index,
        )
        for index, candidate in enumerate(rules)
    )
    referrer_columns = {
        "referrer_type": F.coalesce(
            rule["referrer_type"], _page_type(url, rule), F.lit(OTHER_PAGE_TYPE)
        ),
        "referrer_key": F.when(rule.isNotNull(), F.coalesce(_page_key(url, rule), url)),
    }
    first_match = _rule_at(rules, F.array_min(F.array(*match_indices)))
    return df.withColumn("rule", first_match).withColumns(referrer_columns).drop("rule")
