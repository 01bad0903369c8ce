"""Tests for URL rules and cart payload parsing against hand-computed results."""

import json
from urllib.parse import unquote

import pytest

from footfall.jobs.content.url_filters import count_filter_usage
from footfall.jobs.merchandising.cart_adds import cart_add_attribution_delimited
from footfall.operators.page_rules import (
    CART_RULES,
    DELIMITED_CART_RULES,
    PAGE_RULES,
    build_cart_rules,
    load_rules,
)
from footfall.operators.pages import with_page_types, with_referrer_type
from footfall.sql_definitions import definition
from tests.support import (
    assert_same_rows,
    make_df,
    make_hit,
    make_hits_df,
    rows,
    write_tables,
)

PAGES = {
    "/search/category-dairy/?sort=4": [("search", "category-dairy")],
    "/search/?q=milk": [("search", "search")],
    "/search?q=milk": [],
    "/product/dkp-123/milk": [("product", "123")],
    "/compare/dkp-1/dkp-2": [("product", "compare")],
    "/product/dkp-/x": [("product", "")],
    "/promotion-page/p7/?fresh=1": [("fresh-promotion", "p7")],
    "/brand/acme?page=2": [("brand", "acme")],
    "/brand/": [("brand", "")],
    "/users/login?back=/cart/": [],
    "/checkout/cart/": [("cart", "cart"), ("thankyou page", "thankyou page")],
    "/": [("home-page", "/")],
    "/?ref=nav_logo": [("home-page", "dk-logo")],
    "/?utm=x": [],
    None: [],
}
REFERRERS = {
    "https://www.shop.example/brand/acme/dkp-5": ("brand", "acme"),
    "https://www.shop.example/profile/orders/": ("profile", "orders"),
    "https://mobile.shop.example/": ("homepage", "/"),
    "https://ads.example/click/abc/x": ("adro", "abc"),
    "https://ads.example/view/abc?x": ("adro", "https://ads.example/view/abc?x"),
    "https://www.google.com/search?q=x": ("outsource", "google"),
    "https://www.shop.example/users/login/?back=/cart/": ("other", None),
    "": ("other", None),
    None: ("other", None),
}


def make_urls_df(spark, urls):
    return make_df(spark, "url string", zip(urls))


def test_page_is_classified_by_every_matching_rule(spark):
    classified = with_page_types(make_urls_df(spark, PAGES), "url", PAGE_RULES).drop(
        "page_rule"
    )
    assert_same_rows(
        classified, [(url, *page) for url, pages in PAGES.items() for page in pages]
    )


def test_referrer_is_classified_by_first_matching_rule(spark):
    classified = with_referrer_type(make_urls_df(spark, REFERRERS), "url", CART_RULES)
    assert_same_rows(
        classified, [(url, *referrer) for url, referrer in REFERRERS.items()]
    )


def test_hosts_are_configurable(spark):
    rules = build_cart_rules("store.test", "m.store.test", "banners.test")
    referrers = make_urls_df(
        spark, ["https://banners.test/click/7", "https://store.test/"]
    )
    classified = with_referrer_type(referrers, "url", rules)
    assert rows(classified, "referrer_type", "referrer_key") == [
        ("adro", "7"),
        ("homepage", "/"),
    ]


def test_rules_can_be_read_from_a_file(spark, tmp_path):
    path = tmp_path / "rules.json"
    path.write_text(
        json.dumps([{"pattern": "/blog/", "page_type": "post", "key_from": "segment"}])
    )
    classified = with_page_types(
        make_urls_df(spark, ["/blog/tea?x", "/brand/a"]), "url", load_rules(path)
    )
    assert rows(classified, "page_type", "page_key") == [("post", "tea")]

    path.write_text(
        json.dumps([{"pattern": "/", "page_type": "any", "match": "roughly"}])
    )
    with pytest.raises(ValueError, match="roughly"):
        load_rules(path)


def test_filters_are_parsed_from_first_query_string(spark):
    path = "/search/?q=milk&brand=1&brand=2&sort=&flag&x=a=b?z=9"
    usage = count_filter_usage(
        make_hits_df(spark, [make_hit(1, "2021-01-05 10:00", page_path=path)])
    )
    expected = [("brand", "1"), ("brand", "2"), ("flag", None), ("x", "a=b")]
    assert rows(usage, "filter_name", "filter_value") == expected


def test_legacy_delimited_payload_is_decoded_and_attributed(spark, tmp_path):
    cases = {
        "https://s.test/brand/a%20b+c%/;https://s.test/?x;null;7": [
            ("brand", "a b+c%", "homepage", None, 7, None)
        ],
        "https://s.test/search/?q=1;https://s.test/main/food/;0;-1;3;extra": [
            ("search", "search", "food", 0, None, 3)
        ],
        "https://s.test/cart/dkp-1;https://s.test/search%2Fcategory-tea": [
            ("cart", "cart", "category-tea", None, None, None),
            ("product", "cart", "category-tea", None, None, None),
        ],
        "/dkp-1;bare": [("product", None, "bare", None, None, None)],
        "https://s.test%2Fbrand%2Fa;x": [],
        '{"page-path":"/brand/a;b"}': [],
        "https://s.test/brand/a": [],
    }
    hits = [
        make_hit(n, "2021-01-05 10:00", payload=payload)
        for n, payload in enumerate(cases)
    ]
    cart_adds = cart_add_attribution_delimited(spark, write_tables(tmp_path, hits=hits))
    expected = [row for case_rows in cases.values() for row in case_rows]
    assert_same_rows(cart_adds.drop("date", "view_name", "hits"), expected)


def reference_attribution(payload):
    page, referrer, *ids = (payload.split(";") + [""] * 3)[:5]
    ids = [int(text) if text.isascii() and text.isdigit() else None for text in ids]
    page_parts, referrer_parts = (unquote(url).split("/") for url in (page, referrer))
    first, second, *_ = (page_parts[3:] or page_parts[-1:]) + [None]
    use_first_segment = second is not None and (
        first in ("cart", "landing-page") or (first == "search" and second[:1] == "?")
    )
    sections = (referrer_parts[3:] or referrer_parts[-1:]) + [""]
    section = sections[
        any(pattern in unquote(referrer) for pattern in ("search/category", "/main/"))
    ]
    labels = (
        first if use_first_segment else second,
        "homepage" if section[:1] in ("", "?") else section,
    )
    return [
        (rule.page_type, *labels, *ids)
        for rule in DELIMITED_CART_RULES
        if rule.pattern in page
    ]
