"""Declarative URL classification rules, passed as a parameter to every job that classifies URLs."""

import json
from dataclasses import dataclass
from enum import StrEnum
from pathlib import Path

from footfall.settings import AD_NETWORK_HOST, DESKTOP_HOST, MOBILE_HOST


class MatchType(StrEnum):
    """How a rule's pattern is compared with the raw URL."""

    CONTAINS = "contains"
    EQUALS = "equals"
    STARTS_WITH = "starts_with"


class KeySource(StrEnum):
    """How the page key is extracted from the part of the URL after the pattern."""

    NOWHERE = "nowhere"
    SEGMENT = "segment"
    CATEGORY_SEGMENT = "category_segment"
    PRODUCT_NUMBER = "product_number"
    CLICK_SEGMENT = "click_segment"


@dataclass(frozen=True)
class PageRule:
    """Assigns a `page_type` and a page key to URLs that match `pattern`.

    The key is extracted according to `key_from`, falling back to `key`. With `has_fresh_variant`,
    grocery URLs get the type ``fresh-<page_type>``. An `external` rule matches a third-party site,
    so the shop's sign-in paths do not apply. `name` identifies the rule in the output and defaults
    to the pattern. `referrer_type`, if set, overrides `page_type` when the URL is a referrer.
    """

    pattern: str
    page_type: str
    key_from: KeySource = KeySource.NOWHERE
    key: str | None = None
    match: MatchType = MatchType.CONTAINS
    has_fresh_variant: bool = False
    external: bool = False
    name: str | None = None
    referrer_type: str | None = None


Rules = tuple[PageRule, ...]

FRESH_PREFIX = "fresh-"

# Markers within the shop's URLs.
SIGN_IN_PATHS = ("/users/login/", "/users/register/")
FRESH_MARKER = "fresh=1"
LOGO_QUERY = "?ref=nav_logo"
COMPARISON_PREFIX = "/compare/dkp-"
CATEGORY_PREFIX = "category-"
AD_CLICK_PREFIX = "click/"

_STOREFRONT_RULES: Rules = (
    PageRule("/search/", "search", KeySource.CATEGORY_SEGMENT, key="search"),
    PageRule(
        "/promotion-page/", "promotion", KeySource.SEGMENT, has_fresh_variant=True
    ),
    PageRule(
        "/product-list/", "product-list", KeySource.SEGMENT, has_fresh_variant=True
    ),
    PageRule("/cart/", "cart", key="cart"),
    PageRule("/brand/", "brand", KeySource.SEGMENT),
    PageRule("/dkp-", "product", KeySource.PRODUCT_NUMBER, key="compare"),
    PageRule("/landing-page/", "landing-page", key="landing-page"),
    PageRule("/landings/", "landings", KeySource.SEGMENT),
    PageRule("/main/", "main", KeySource.SEGMENT),
)

# Possible landing pages of a session.
LANDING_RULES: Rules = (
    *_STOREFRONT_RULES,
    PageRule("/", "home-page", key="/", match=MatchType.EQUALS, name="home-page"),
    PageRule(
        f"/{LOGO_QUERY}",
        "home-page",
        key="dk-logo",
        match=MatchType.EQUALS,
        name="home-page",
    ),
)

# All page types of the shop.
PAGE_RULES: Rules = (
    *LANDING_RULES,
    PageRule("/incredible-offers", "incredible offer", key="incredible offer"),
    PageRule("/profile/", "profile", key="profile"),
    PageRule("/checkout", "thankyou page", key="thankyou page"),
    PageRule("/cash-on-delivery", "thankyou page", key="thankyou page"),
)

# Product listing pages that support filters.
LISTING_RULES: Rules = (
    PageRule("/search/", "search"),
    PageRule("/promotion-page/", "promotion"),
    PageRule("/product-list/", "product-list"),
    PageRule("/brand/", "brand"),
    PageRule("/landing-page/", "landing-page"),
    PageRule("/incredible-offers", "incredible offer"),
    PageRule("/seller/", "seller"),
)

# Pages that may show grocery content.
GROCERY_RULES: Rules = tuple(
    rule
    for rule in _STOREFRONT_RULES
    if rule.has_fresh_variant or rule.page_type in ("search", "product", "main")
)

# Pages referenced by the legacy semicolon-delimited cart payload.
DELIMITED_CART_RULES: Rules = _STOREFRONT_RULES


def build_cart_rules(
    desktop_host: str = DESKTOP_HOST,
    mobile_host: str = MOBILE_HOST,
    ad_network_host: str = AD_NETWORK_HOST,
) -> Rules:
    """Build the rules for the absolute URLs in cart payloads, in order of precedence."""
    homepage_rules = (
        PageRule(
            url, page_type, key="/", match=MatchType.EQUALS, referrer_type="homepage"
        )
        for host, page_type in (
            (desktop_host, "homepage"),
            (mobile_host, "mobile-homepage"),
        )
        for url in (f"https://{host}/", f"https://{host}/{LOGO_QUERY}")
    )
    search_engine_rules = (
        PageRule(
            prefix, "outsource", key=engine, match=MatchType.STARTS_WITH, external=True
        )
        for prefix, engine in (
            ("https://www.google.", "google"),
            ("https://www.bing.", "bing"),
        )
    )
    return (
        *_STOREFRONT_RULES,
        PageRule("/profile/", "profile", KeySource.SEGMENT),
        PageRule(f"{ad_network_host}/", "adro", KeySource.CLICK_SEGMENT),
        *homepage_rules,
        *search_engine_rules,
    )


CART_RULES: Rules = build_cart_rules()


def load_rules(path: str | Path) -> Rules:
    """Read rules from a JSON list of objects with the fields of `PageRule`."""
    enum_fields = {"key_from": KeySource, "match": MatchType}
    return tuple(
        PageRule(
            **{
                name: enum_fields[name](v) if name in enum_fields else v
                for name, v in entry.items()
            }
        )
        for entry in json.loads(Path(path).read_text(encoding="utf-8"))
    )
