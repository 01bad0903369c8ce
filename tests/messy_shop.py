"""Generators for a small synthetic e-commerce dataset consisting mostly of edge cases.

The dates span a month boundary, the Jalali New Year and the start of daylight saving time. Hits are
skewed, with a third belonging to one visitor. Some timestamps are tied or exactly one session gap
apart, and the feeds contain deliberately malformed text.
"""

import datetime as dt
import json
import random
from decimal import Decimal

from tests.support import day, make_hit, parse_timestamp

DAYS = [
    day(f"2021-{month_day}")
    for month_day in ("02-28", "03-20", "03-21", "03-30", "04-06", "04-08")
]
VIEWS = ["Web", "Web", "App", "OutletApp", "", "وب / x=1"]
LONG_TEXT = "é😀" * 300

PATHS = [
    None,
    "",
    "(not set)",
    "/",
    "/?ref=nav_logo",
    "/?utm=x",
    "/search/?q=milk&brand=1&brand=2&sort=&flag&&x=a=b?z=9",
    "/search/category-dairy/?sort=4",
    "/search?next=/search/category-dairy",
    "/product/dkp-1/milk",
    "/product/dkp-01/milk",
    "/product/dkp-2?x",
    "/product/dkp-/x",
    "/product/olddkp-3/dkp-4",
    "/product/dkp-99999999999999999999/",
    "/compare/dkp-1/dkp-2",
    "/promotion-page/p7/?fresh=1",
    "/product-list/l1?refresh=10",
    "/product-list/l1/",
    f"/brand/{LONG_TEXT}a/?{LONG_TEXT}={LONG_TEXT}",
    f"/brand/{LONG_TEXT}b/",
    "/brand/",
    "/seller/s/?",
    "/x?back=/search/",
    "/users/login?back=/cart/",
    "/checkout/cart/",
    "/checkout/cash-on-delivery",
    "/main/food-beverage/",
    "/landings/a/landing-page/",
    "/profile/orders/",
    "/incredible-offers?sort=1",
    f"/faq/{LONG_TEXT}a",
    f"/faq/{LONG_TEXT}b",
]
URLS = [
    *(f"https://www.shop.example{path}" for path in PATHS if path),
    None,
    "",
    "https://mobile.shop.example/",
    "https://ads.example/click/abc/x",
    "https://ads.example/click?abc",
    "https://ads.example/view/abc",
    "https://www.google.com/search?q=x",
    "https://www.bing.com/users/login/",
]
TEXTS = [
    None,
    None,
    "",
    "(not set)",
    "a",
    "a ",
    "\xa0A\t",
    LONG_TEXT + "a",
    LONG_TEXT + "b",
]


def _random_timestamp(rng: random.Random) -> dt.datetime:
    """Return a timestamp within two hours of local midnight, often on a ten-minute boundary."""
    window_start = dt.datetime.combine(rng.choice(DAYS), dt.time(18, 30))
    boundary = window_start + dt.timedelta(minutes=10 * rng.randrange(20))
    return boundary + dt.timedelta(microseconds=rng.choice([0, 0, 1]))


def _random_payload(rng: random.Random) -> str:
    ids = [1, 2, 3, "4", 11, 12, 21, 0, "0", "", None, "n/a", -5, 1.5, 2**63]
    cart = {
        "page-path": rng.choice(URLS),
        "referrer-path": rng.choice(URLS),
        "user-id": rng.choice([*ids, *range(100, 160)]),
        "cart-id": rng.choice(ids),
        "variant-id": rng.choice(ids),
    }
    valid_json = json.dumps(cart)
    legacy_payload = f"{cart['page-path']};{cart['referrer-path']};null;7"
    malformed = ["", "[]", "{}", "null"]
    malformed += [
        valid_json[:-1],
        valid_json + "x",
        valid_json.replace('"', "'"),
        f"[{valid_json}]",
    ]
    return rng.choice(
        [valid_json, valid_json, valid_json, legacy_payload, rng.choice(malformed)]
    )


def generate_messy_hits(rng: random.Random, count: int = 2500) -> list[dict]:
    """Generate shuffled hits plus 10% duplicates, with some hits arriving three days late."""
    event_types = [
        "event",
        "promo_view",
        "promo_click",
        "list_click",
        "add_to_cart",
        "purchase",
    ]
    options_by_column = {
        "view_name": VIEWS,
        "hit_type": ["pageview"] * 6 + event_types,
        "page_path": PATHS,
        "source": [None] * 8 + TEXTS,
        "medium": [None, "(not set)", "email", "Email", "cpc", "start"],
        "device": [None, "(not set)", "mobile", "mobile "],
        "os": [None, "Robo"],
        "event_category": [None, "FAQ", "FAQ", "faq"],
        "promo_position": [None, None, "top ", 'a"b'],
        "list_name": [
            None,
            "HOME-a",
            "HOME-a ",
            " HOME",
            "trend-1",
            "trend-1\t",
            "PDP" + LONG_TEXT,
        ],
        "product_id": [None, *range(1, 15)],
        "transaction_id": [None, *range(55, 70)],
        "revenue": [None, Decimal("0.00"), Decimal("10.50"), Decimal("-3.25")],
        "goal_ids": [None, [], [None], [12], [12, 12, 18], [None, 18]],
        **dict.fromkeys(
            ("campaign", "content_group", "event_label", "search_term"), TEXTS
        ),
        **dict.fromkeys(("keyword", "ad_content", "event_action"), TEXTS[1:5]),
        **dict.fromkeys(
            ("promo_id", "promo_name", "promo_creative"), [None, None, *TEXTS[2:6]]
        ),
    }
    hits = []
    for hit_id in rng.sample(range(-count, count), count):
        ts = _random_timestamp(rng)
        values = {
            column: rng.choice(options) for column, options in options_by_column.items()
        }
        values["user_id"] = -1 if rng.random() < 1 / 3 else rng.randrange(40)
        values["received_at"] = ts + dt.timedelta(days=rng.choice([0] * 9 + [3]))
        values["payload"] = _random_payload(rng) if rng.random() < 0.15 else None
        hits.append(make_hit(hit_id, ts, **values))
    hits += rng.choices(hits, k=count // 10)
    rng.shuffle(hits)
    return hits


def _random_report_body(
    rng: random.Random, date: dt.date, has_next: bool
) -> str | None:
    dimensions = {
        "ga:date": [f"{date:%Y%m%d}"] * 6 + ["(other)", "20210230"],
        "ga:pagepath": PATHS,
        **dict.fromkeys(("ga:source", "ga:campaign", "ga:productListName"), TEXTS),
    }
    metrics = [
        "ga:pageviews",
        "ga:uniquePageviews",
        "ga:sessions",
        "ga:searchExits",
        "ga:users",
    ]
    metrics += ["ga:uniquePurchases", "ga:productRevenuePerPurchase"]
    dimension_names = rng.sample([*dimensions, "ga:source"], 6)
    metric_headers = [{"name": name} for name in rng.choices(metrics, k=5)]
    metric_values = ["1", "25", "-3", "2.0", "2.5", "1,204", "", " 4", "1e3"]
    report_rows = [
        {
            "dimensions": [rng.choice(dimensions[name]) for name in dimension_names][
                : rng.choice([6, 6, 4])
            ],
            "metrics": [
                {"values": rng.choices(metric_values, k=rng.choice([3, 5, 6]))}
                for _ in range(rng.choice([0, 1, 1, 2]))
            ],
        }
        for _ in range(rng.choice([0, 4, 6]))
    ]
    report = {
        "columnHeader": {
            "dimensions": dimension_names,
            "metricHeader": {"metricHeaderEntries": metric_headers},
        },
        "data": {"rows": report_rows + report_rows[:1]} if report_rows else {},
        **({"nextPageToken": "2"} if has_next else {}),
    }
    valid_json = json.dumps({"reports": [report, {"data": {"rows": [{}]}}]})
    invalid_bodies = [
        None,
        valid_json[:-1],
        valid_json + "}",
        '{"error": {"code": 429}}',
        '{"reports": []}',
    ]
    return rng.choice(invalid_bodies) if rng.random() < 0.15 else valid_json


def _generate_attribution_lines(rng: random.Random) -> list[dict]:
    lines = []
    for line_id in rng.sample(range(1000), 400):
        feed = rng.choice(["traffic", "traffic", "revenue", "revenue", "cost"])
        counts = ["0", "3", "40", "", "n/a", "1.5"]
        fields = [
            rng.choice([*map(str, DAYS), "2021-02-30", "2021-3-1", "date"]),
            rng.choice(["t" * 20 + "a", "t" * 20 + "b"]),
            rng.choice(["", "(not set)", " net", '"a, ""b"""']),
            *("c", "", '""', "r\\", "robo"),
            *rng.choices(counts, k=3 if feed == "traffic" else 1),
            *(
                []
                if feed == "traffic"
                else [rng.choice(["9.9", "-2.75", "0.995", "7", "", "n/a"])]
            ),
        ]
        csv_line = ",".join(fields)
        malformed = [
            None,
            "",
            csv_line + ",",
            csv_line + "," * 30_000,
            ",".join(fields[:-1]),
        ]
        lines.append(
            {
                "line_id": line_id,
                "app": rng.choice(["phone", "a/b=c é"]),
                "sandbox": rng.random() < 0.2,
                "feed": feed,
                "landed_at": parse_timestamp("2021-04-09"),
                "csv_line": rng.choice(malformed) if rng.random() < 0.1 else csv_line,
            }
        )
    return lines


def _generate_email_responses(rng: random.Random) -> list[dict]:
    campaign_ids = [*map(str, range(30)), "007", "x", None]
    counts = ["0", "5", "20", "100", "", "n/a", "1,204", "-1", None]
    timestamps = [
        *(f"{date} 23:59:59" for date in DAYS),
        "2021-04-09 00:00:00",
        "2021-02-30 10:00:00",
    ]
    responses = []
    for response_id in range(120):
        kind = rng.choice(["campaigns", "summary", "summary", "summary"])
        campaigns = [
            {
                "id": rng.choice(campaign_ids),
                "name": rng.choice(TEXTS),
                "subject": rng.choice(TEXTS),
                "created": rng.choice(timestamps),
                "status": rng.choice(["3"] * 6 + ["1", None]),
            }
            for _ in range(6)
        ]
        summary = {
            metric: rng.choice(counts)
            for metric in ("sent", "opened", "unique_clicks", "bounced")
        }
        valid_json = json.dumps(
            {"data": [*campaigns, 5, None] if kind == "campaigns" else summary}
        )
        invalid_bodies = [
            None,
            valid_json[:-1],
            '{"data": ""}',
            '{"data": {}}',
            '{"data": []}',
        ]
        responses.append(
            {
                "response_id": response_id,
                "kind": kind,
                "campaign_id": rng.choice(campaign_ids),
                "fetched_at": dt.datetime.combine(rng.choice(DAYS), dt.time()),
                "body": (
                    rng.choice(invalid_bodies) if rng.random() < 0.15 else valid_json
                ),
            }
        )
    return responses


def _generate_report_periods(rng: random.Random) -> list[dict]:
    boundary_dates = [None, *DAYS, day("2021-03-22"), day("1990-01-31"), dt.date.max]
    boundary_columns = [
        f"{period}_{boundary}"
        for period in ("current_month", "last_month", "last_year")
        for boundary in ("start", "end")
    ]
    return [
        {
            "id": period_id,
            "app_type": rng.choice([*VIEWS, "Kiosk"]),
            "report_date": rng.choice([*DAYS, day("2021-04-09")]),
            **{column: rng.choice(boundary_dates) for column in boundary_columns},
            **{
                f"{prefix}_users": rng.choice([None, 0, 500])
                for prefix in ("cm", "lm", "ly", "cd")
            },
        }
        for period_id in range(30)
    ]


def _generate_catalog(rng: random.Random) -> dict[str, list[dict]]:
    categories = [
        (1, "shop", "food-beverage", 20, None),
        (2, "shop", "dairy", 22, None),
        (3, "shop", "dairy", 20, None),
        (4, "shop", None, 22, None),
        (5, "shop", "toys", 23, None),
        (6, "shop", "aside", 21, None),
        (7, "shop", "unplaced", 21, None),
        (20, "supply", None, None, "FF"),
        (21, "supply", None, None, "DF"),
        (22, "supply", None, None, None),
        (23, "supply", None, None, "Ff"),
    ]
    tree = [
        *[(1, None, 1, 1), (2, 1, 1, 1)] * 2,
        *[
            (2, 5, 5, 1),
            (3, 2, 1, 1),
            (4, 3, 1, 1),
            (3, 4, 1, 1),
            (5, 99, 5, 1),
            (5, 5, 5, 1),
        ],
        (6, 1, 1, 0),
        *[(20, None, 20, None), (21, None, 21, None), (23, None, 23, None)],
        *[(22, 20, 20, None), (22, 21, 21, None)],
    ]
    category_columns = ("id", "kind", "code", "supply_category_id", "title_en")
    tree_columns = ("category_id", "parent_id", "root_id", "main")
    return {
        "categories": [dict(zip(category_columns, row)) for row in categories],
        "category_tree": [dict(zip(tree_columns, row)) for row in tree],
        "products": [
            {
                "id": product_id,
                "category_id": [None, 2, 3, 4, 5, 6, 7, 99][product_id % 8],
                "variant_ids": [product_id, product_id, None, rng.choice([11, 12, 21])],
            }
            for product_id in range(1, 15)
        ],
    }


def _generate_shop_records(rng: random.Random) -> dict[str, list[dict]]:
    user_ids = [None, 1, 1, 1, 2, 3, 4, 5]
    platforms = [None, "app", "desktop"]
    warehouse_ids = [None, 1, 29, 29, 36]
    raw_jalali_dates = ["1399/12/30", "۱۴۰۰-۱-٢", "1399😀7x30"]
    raw_jalali_dates += [None, "", "1400/12/30", " 1400/1/1", "1500/1/1"]

    def random_array(options: list) -> list | None:
        return rng.choice(
            [None, *(rng.choices(options, k=size) for size in (0, 1, 3, 6))]
        )

    def make_record(**values) -> dict:
        return {
            "user_id": rng.choice(user_ids),
            "created_at": _random_timestamp(rng),
            **values,
        }

    def make_cart(cart_id: int) -> dict:
        status = rng.choice([None, "open"])
        cart = make_record(id=cart_id, status=status, source=rng.choice(platforms))
        shipments = [
            {
                "warehouse_id": warehouse_id,
                "active": rng.choice([None, 0, 1]),
                "created_at": ts,
            }
            for warehouse_id in warehouse_ids
            for ts in (
                cart["created_at"],
                cart["created_at"],
                _random_timestamp(rng),
                None,
            )
        ]
        variant_ids = random_array([None, 99, *range(1, 15)])
        return {
            **cart,
            "variant_ids": variant_ids,
            "shipments": random_array([None, *shipments]),
        }

    orders = [
        make_record(
            id=order_id,
            status=rng.choice(
                [None, "sent", "Canceled", "canceled", "canceled_system"]
            ),
            source=rng.choice(platforms),
            delivery_jalali=rng.choice(raw_jalali_dates),
            warehouse_ids=random_array(warehouse_ids),
        )
        for order_id in range(60)
    ]
    payments = [
        make_record(
            order_id=rng.choice([None, *range(65)]),
            status=rng.choice([None, "paid", "paid"]),
        )
        for _ in range(90)
    ]
    return {
        "shop_orders": orders,
        "payments": payments + payments[:10],
        "carts": [make_cart(cart_id) for cart_id in range(120)],
        "user_addresses": [
            {"user_id": user_id, "city_id": city_id}
            for user_id, city_id in [
                (1, 1698),
                (1, 1698),
                (1, 1623),
                (2, 1623),
                (3, None),
                (4, 7),
            ]
        ],
    }
