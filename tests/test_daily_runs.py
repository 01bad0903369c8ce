"""End-to-end job tests across multiple nightly runs, as in production."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from footfall.jobs.audience.periods import period_users
from footfall.jobs.audience.profiles import (
    upsert_profiles,
    profile_table,
    read_profiles,
)
from footfall.jobs.marketing.apps import app_attribution, read_attribution_feed
from footfall.jobs.traffic.ingest import ingest_hits
from footfall.sql_definitions import definition
from tests.support import (
    day,
    make_hit,
    make_hits_df,
    parse_timestamp,
    rows,
    write_tables,
)


def test_profile_upsert_applies_late_hit_and_ignores_replayed_hits(spark, run):
    table = profile_table(spark, run)
    on_time_hit = make_hit(1, "2021-01-05 10:00", page_path="/second")
    late_hit = make_hit(
        2,
        "2021-01-04 10:00",
        page_path="/first",
        received_at=parse_timestamp("2021-01-06"),
    )
    for batch in ([on_time_hit], [late_hit, late_hit], [on_time_hit, late_hit]):
        upsert_profiles(table, make_hits_df(spark, batch))
    profile_rows = rows(read_profiles(table), "first_ts", "hits", "first_page_path")
    assert profile_rows == [(late_hit["ts"], 2, "/first")]


def test_period_user_counts_are_backfilled_once_and_refreshed_while_recent(
    spark, tmp_path, run
):
    dates = ["2021-04-03", "2021-04-04", "2021-04-09"]
    periods = [
        {"id": n, "app_type": "Web", "report_date": day(d)} for n, d in enumerate(dates)
    ]
    for user_count in (1, 2):
        visits = [(user, date) for user in range(user_count) for date in dates]
        hits = [
            make_hit(n, f"{date} 10:00", user_id=user)
            for n, (user, date) in enumerate(visits)
        ]
        data_dir = write_tables(
            tmp_path / str(user_count), hits=hits, report_periods=periods
        )
        stored_df = period_users(spark, data_dir, run)
    assert rows(stored_df, "id", "cd_users") == [(0, 1), (1, 2), (2, None)]
