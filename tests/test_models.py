"""Tests for model quality on held-out dates and for data leakage."""

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from footfall.functions.dates import DateRange
from footfall.jobs.audience.identity import flag_automated, exclude_automated
from footfall.models.forecast import daily_users_forecast, fit_trends, forecast
from footfall.models.purchase import build_session_features, session_purchase_model
from footfall.models.recommendations import (
    mine_association_rules,
    carousel_recommendations,
    recommend,
)
from footfall.models.segments import visitor_segments
from footfall.sql_definitions import definition
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    make_hit,
    make_hits_df,
    parse_timestamp,
    rows,
    run_sql,
    write_tables,
)

CUTOFF = day("2021-03-15")


def area_under_roc(predictions):
    ranks = predictions.probability.rank()
    positives = predictions.purchased.sum()
    u_statistic = ranks[predictions.purchased].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(predictions) - positives))


@pytest.mark.parametrize(
    ("tables", "least_area"), [("sample_dir", 0.58), ("large_dir", 0.65)]
)
def test_purchase_model_auc_and_calibration_on_holdout(
    spark, request, tables, least_area
):
    predictions = (
        session_purchase_model(spark, request.getfixturevalue(tables))
        .toArrow()
        .to_pandas()
    )
    assert predictions.date.min() == CUTOFF
    assert area_under_roc(predictions) >= least_area
    assert 0.75 <= predictions.probability.mean() / predictions.purchased.mean() <= 1.25


def test_session_features_ignore_everything_after_the_first_hit(spark):
    past_hits = [
        make_hit(1, "2021-01-04 10:00", hit_type="purchase"),
        make_hit(2, "2021-01-05 10:00"),
    ]
    future_hits = [
        make_hit(
            3,
            "2021-01-05 10:01",
            hit_type="purchase",
            source="ads",
            medium="cpc",
            device="tv",
        ),
        make_hit(4, "2021-01-06 10:00", hit_type="purchase"),
    ]
    before, after = (
        rows(
            build_session_features(make_hits_df(spark, hits))
            .where("session_id = 2")
            .drop("purchased")
        )
        for hits in (past_hits, past_hits + future_hits)
    )
    assert before == after


def load_product_histories(data_dir):
    train = defaultdict(set)
    holdout = defaultdict(set)
    interactions = run_sql(data_dir, definition("local_hits")).filter(
        "product_id IS NOT NULL"
    )
    for user, product, date in interactions.select(
        "user_id, product_id, date"
    ).fetchall():
        (train if date < CUTOFF else holdout)[user].add(product)
    return (
        train,
        holdout,
        Counter(product for products in train.values() for product in products),
    )


def validate_recommendations(recommendations, train, known_products):
    recs_by_user = defaultdict(list)
    for user, *entry in rows(recommendations):
        recs_by_user[user].append(entry)
    assert recs_by_user.keys() <= train.keys()
    for user, seen in train.items():
        ranks, products, scores = (
            zip(*recs_by_user[user]) if recs_by_user[user] else ((), (), ())
        )
        assert ranks == tuple(range(1, min(10, len(known_products) - len(seen)) + 1))
        assert len(
            {p for p in products if p in known_products and p not in seen}
        ) == len(products)
        assert list(scores) == sorted(scores, reverse=True)
    return {
        user: {product for _, product, _ in entries}
        for user, entries in recs_by_user.items()
    }


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    train, holdout, popularity = load_product_histories(large_dir)
    recs_by_user = validate_recommendations(
        carousel_recommendations(spark, large_dir), train, popularity
    )
    popular = sorted(popularity, key=lambda product: (-popularity[product], product))
    successes = baseline = 0
    for user, seen in train.items():
        unseen = [
            product for product in popular[: len(seen) + 10] if product not in seen
        ]
        baseline += not holdout[user].isdisjoint(unseen[:10])
        successes += not holdout[user].isdisjoint(recs_by_user[user])
    assert successes >= 1.1 * baseline > 0


def test_forecast_error_is_bounded_for_high_traffic_views(spark, large_dir):
    result = daily_users_forecast(spark, large_dir).toArrow().to_pandas()
    assert (result.date.min(), result.date.max()) == (
        day("2021-03-26"),
        day("2021-04-08"),
    )
    high_traffic_views = [
        view
        for _, view in result.groupby("view_name")
        if view.actual_users.mean() >= 50
    ]
    assert high_traffic_views
    for view in high_traffic_views:
        error = (view.forecast_users - view.actual_users).abs().sum()
        assert len(view) == 14 and error <= 0.18 * view.actual_users.sum()


def test_forecast_is_robust_to_outliers_gaps_and_short_histories(spark):
    def expected_users(offset):
        return (1000 + 5 * offset) * (0.6 if offset % 7 == 0 else 1)

    start = day("2021-01-01")
    observed = {
        offset: expected_users(offset) for offset in range(84) if not 20 <= offset < 34
    }
    observed |= {80: 50_000, -300: 10}
    daily = [
        ("Web", start + dt.timedelta(offset), int(n)) for offset, n in observed.items()
    ]
    history = make_df(
        spark, "view_name string, date date, users bigint", [*daily, ("New", start, 7)]
    )
    horizon = DateRange(start + dt.timedelta(84), start + dt.timedelta(97))
    predicted = [users for *_, users in rows(forecast(fit_trends(history), horizon))]
    assert predicted == pytest.approx(
        [7] * 14 + [expected_users(n) for n in range(84, 98)], rel=0.08
    )


def test_trend_fit_uses_full_history_and_downweights_older_days(spark):
    def fit_level(perturbed_day):
        users = ((n, 1400 if n == perturbed_day else 1000) for n in range(200))
        daily = [
            ("Web", day("2020-06-01") + dt.timedelta(n), count) for n, count in users
        ]
        history = make_df(spark, "view_name string, date date, users bigint", daily)
        return fit_trends(history).first().level

    assert fit_level(None) == pytest.approx(1000)
    assert 1e-3 < abs(fit_level(0) - 1000) < abs(fit_level(199) - 1000)


def test_recommendations_with_candidate_pruning_match_brute_force(spark):
    rng = random.Random(6)
    interactions = [(n // 12, int(rng.paretovariate(0.5)) % 150) for n in range(1500)]
    hits = [
        make_hit(n, "2021-01-05 10:00", user_id=u, product_id=p)
        for n, (u, p) in enumerate(interactions)
    ]
    hits, distinct_pairs = make_hits_df(spark, hits), set(interactions)
    rules = {
        (a, b): confidence for a, b, confidence in rows(mine_association_rules(hits))
    }
    assert max(Counter(a for a, _ in rules).values()) > 50
    users = {user for user, _ in distinct_pairs}
    popularity = Counter(product for _, product in distinct_pairs)
    expected = []
    for user in users:
        seen = [product for visitor, product in distinct_pairs if visitor == user]
        scores = {
            product: count / len(users)
            + max(rules.get((antecedent, product), 0) for antecedent in seen)
            for product, count in popularity.items()
            if product not in seen
        }
        top_products = sorted(scores, key=lambda product: (-scores[product], product))[
            :5
        ]
        expected += [
            (user, rank, p, scores[p]) for rank, p in enumerate(top_products, 1)
        ]
    assert_same_rows(recommend(hits, 5), expected)


def test_forecast_covers_known_views_and_ignores_future_hits(spark, tmp_path):
    past_hits = [
        make_hit(1, "2021-03-24 10:00"),
        *[make_hit(2, "2020-04-01 10:00", view_name="")] * 2,
    ]
    future_hits = [
        make_hit(3, "2021-03-25 19:30"),
        make_hit(4, "2021-03-27 10:00", view_name="Launched"),
    ]
    before, after = (
        rows(daily_users_forecast(spark, write_tables(tmp_path / name, hits=hits)))
        for name, hits in (("before", past_hits), ("after", past_hits + future_hits))
    )
    assert [row[:3] for row in before] == [row[:3] for row in after]
    assert Counter(view for view, *_ in after) == {"": 14, "Web": 14}
    assert [row[:2] for row in after if row[3]] == [("Web", day("2021-03-26"))]


def test_segmentation_handles_fewer_distinct_profiles_than_clusters(spark, tmp_path):
    hits = [
        make_hit(n, "2021-01-05 10:00", user_id=user)
        for n, user in enumerate([1, 2, 3, 3, 3])
    ]
    segments = visitor_segments(spark, write_tables(tmp_path, hits=hits + hits[:1]))
    assert rows(segments, "user_id", "segment") == [(1, 0), (2, 0), (3, 1)]


def test_flags_crawlers_and_shared_ids_but_not_humans(spark):
    def make_user_hits(user, count, interval_seconds, **generators):
        start = parse_timestamp("2021-01-05 00:00")
        return [
            make_hit(
                1000 * user + n,
                start + dt.timedelta(seconds=n * interval_seconds),
                user_id=user,
                **{name: generate(n) for name, generate in generators.items()},
            )
            for n in range(count)
        ]

    human_hits = (
        make_user_hits(
            1, 25, 2, os=lambda n: [None, "Robo", " robo", "(not set)"][n % 4]
        )
        * 3
    )
    hits = make_hits_df(
        spark,
        human_hits
        + make_user_hits(2, 40, 1)
        + make_user_hits(3, 18, 3600)
        + make_user_hits(4, 400, 20)
        + make_user_hits(5, 8, 60, os=str)
        + make_user_hits(6, 25, 60, payload=lambda n: f'{{"user-id": {n + 1}}}'),
    )
    flags = flag_automated(hits)
    reasons = [
        "",
        "hits_per_minute",
        "hours_per_day",
        "hits_per_day",
        "platforms",
        "accounts",
    ]
    assert rows(flags, "user_id", "reasons") == list(enumerate(reasons, start=1))
    assert set(rows(exclude_automated(hits, flags), "user_id")) == {(1,)}
