"""Tests for session boundaries and hit ordering, especially across time slot boundaries."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from footfall.operators.sequences import funnel_depth, asof_join, pageview_steps
from footfall.operators.sessions import get_entry_hits, sessionize, summarize_sessions
from tests.support import make_hit, make_hits_df, parse_timestamp, rows


def test_session_ends_after_gap_over_thirty_minutes_or_at_local_midnight(spark):
    hits = [
        make_hit(9, "2021-01-05 10:00:00"),
        make_hit(8, "2021-01-05 10:00:00"),
        make_hit(7, "2021-01-05 10:30:00"),
        make_hit(7, "2021-01-05 10:30:00"),
        make_hit(6, "2021-01-05 11:00:00.000001"),
        make_hit(5, "2021-01-05 11:01:00", view_name="App"),
        make_hit(4, "2021-01-05 20:29:59"),
        make_hit(3, "2021-01-05 20:30:00"),
    ]
    actual = rows(
        sessionize(make_hits_df(spark, hits)), "hit_id", "session_id", "hit_no"
    )
    assert actual == [
        (3, 3, 1),
        (4, 4, 1),
        (5, 5, 1),
        (6, 6, 1),
        (7, 8, 3),
        (8, 8, 1),
        (9, 8, 2),
    ]


def test_session_source_and_medium_come_from_same_hit(spark):
    hits = [
        make_hit(
            1,
            "2021-01-05 10:20",
            hit_type="event",
            page_path="/event",
            medium="ignored",
        ),
        make_hit(2, "2021-01-05 10:25"),
        make_hit(3, "2021-01-05 10:35", page_path="/first", source="mail"),
        make_hit(
            4, "2021-01-05 11:01", page_path="/second", source="ads", medium="cpc"
        ),
        *[make_hit(5, "2021-01-05 11:02", hit_type="purchase", revenue=Decimal("2.50"))]
        * 2,
    ]
    entry_hits = get_entry_hits("session_id", "landing_path", "source", "medium")
    sessions_df = summarize_sessions(
        make_hits_df(spark, hits), entry_hits, ["hits", "revenue"]
    )
    columns = ("session_id", "landing_path", "source", "medium", "hits", "revenue")
    assert rows(sessions_df, *columns) == [
        (1, "/first", "mail", None, 5, Decimal("2.50"))
    ]


def test_rejects_unknown_entry_columns():
    with pytest.raises(ValueError, match="exit_path"):
        get_entry_hits("exit_path")


@pytest.fixture(scope="module")
def random_hits():
    """Generate hits with skewed user activity, tied timestamps and single-letter or null paths."""
    rng = random.Random(3)
    return [
        make_hit(
            hit_id,
            parse_timestamp("2021-01-05 04:00")
            + dt.timedelta(seconds=150 * rng.randrange(200)),
            user_id=int(rng.paretovariate(0.6)) % 60,
            hit_type=rng.choice(["pageview", "event"]),
            page_path=rng.choice([None, *"abcd"]),
        )
        for hit_id in rng.sample(range(10_000), 2000)
    ]


def reference_sessions(hits, gap=dt.timedelta(minutes=30)):
    sessions_by_user = defaultdict(list)
    for hit in sorted(hits, key=lambda h: (h["ts"], h["hit_id"])):
        user_sessions = sessions_by_user[hit["user_id"]]
        if not user_sessions or hit["ts"] - user_sessions[-1][-1]["ts"] > gap:
            user_sessions.append([])
        user_sessions[-1].append(hit)
    return [
        session
        for user_sessions in sessions_by_user.values()
        for session in user_sessions
    ]


@pytest.mark.parametrize("minutes", [3, 45])
def test_session_gap_is_configurable(spark, random_hits, minutes):
    gap = dt.timedelta(minutes=minutes)
    hits_df = make_hits_df(spark, random_hits)
    sessions = reference_sessions(random_hits, gap)
    expected = [
        (h["hit_id"], s[0]["hit_id"], n) for s in sessions for n, h in enumerate(s, 1)
    ]
    assert rows(sessionize(hits_df, gap), "hit_id", "session_id", "hit_no") == sorted(
        expected
    )
    assert summarize_sessions(hits_df, gap=gap).count() == len(sessions)


def test_pageview_steps_pairs_each_pageview_with_next(spark, random_hits):
    expected = []
    for session in reference_sessions(random_hits):
        ids = [h["hit_id"] for h in session if h["hit_type"] == "pageview"]
        expected += [
            (a, b, a == ids[0], b is None) for a, b in zip(ids, [*ids[1:], None])
        ]
    steps_df = pageview_steps(make_hits_df(spark, random_hits * 2), F.col("hit_id"))
    assert rows(steps_df, "value", "next_value", "is_entrance", "is_exit") == sorted(
        expected
    )


@pytest.mark.parametrize("letters", ["abcd", "aaaba"])
def test_funnel_depth_counts_steps_completed_in_order(spark, random_hits, letters):
    expected = []
    for session in reference_sessions(random_hits):
        depth = 0
        for hit in session:
            depth += hit["page_path"] == letters[depth : depth + 1]
        expected.append((session[0]["user_id"], depth))
    steps = [F.col("page_path") == letter for letter in letters]
    depths_df = funnel_depth(make_hits_df(spark, random_hits * 2), steps)
    assert rows(depths_df, "user_id", "depth") == sorted(expected)


@pytest.mark.parametrize("minutes", [7.5, 30])
def test_asof_join_matches_latest_candidate(spark, random_hits, minutes):
    tolerance = dt.timedelta(minutes=minutes)
    expected = []
    for left_hit in (h for h in random_hits if h["page_path"] == "a"):
        candidates = [
            (h["ts"], h["hit_id"])
            for h in random_hits
            if (h["page_path"], h["user_id"]) == ("b", left_hit["user_id"])
            and left_hit["ts"] - tolerance <= h["ts"] <= left_hit["ts"]
        ]
        if candidates:
            expected.append((left_hit["hit_id"], max(candidates)[1]))
    hits_df = make_hits_df(spark, random_hits).select(
        "hit_id", "user_id", "view_name", "ts", "page_path"
    )
    join_inputs = (hits_df.filter(F.col("page_path") == letter) for letter in "ab")
    joined_df = asof_join(*join_inputs, tolerance)
    assert rows(joined_df.selectExpr("hit_id", "match.hit_id AS matched")) == sorted(
        expected
    )
