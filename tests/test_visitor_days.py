"""Tests that stored visitor days replace reads of historical hits without losing late data."""

from dataclasses import replace

from footfall.functions.dates import DateRange
from footfall.jobs.audience.active_users import active_users_by_device
from footfall.jobs.audience.periods import period_users
from footfall.jobs.audience.presence import visitor_days
from footfall.plans.target import RepairOptions
from tests.support import day, make_hit, rows, write_tables

MARCH_HITS = [make_hit(n, f"2021-03-{n} 10:00", user_id=n) for n in (20, 21, 22)]


def test_window_counts_include_deleted_processed_files_and_late_arrivals(
    spark, tmp_path, run
):
    first_run = replace(run, date=day("2021-03-24"))
    old_data_dir = write_tables(tmp_path / "old", hits=MARCH_HITS)
    visitor_days(spark, old_data_dir, first_run)
    active_users_by_device(spark, old_data_dir, first_run)

    late_hit = make_hit(1, "2021-03-15 10:00")
    returning_hit = make_hit(2, "2021-04-08 10:00", user_id=20)
    march_bounds = {
        "last_month_start": day("2021-03-01"),
        "last_month_end": day("2021-03-21"),
    }
    period = {
        "id": 1,
        "app_type": "Web",
        "report_date": day("2021-04-08"),
        **march_bounds,
    }
    new_data_dir = write_tables(
        tmp_path / "new",
        hits=[MARCH_HITS[-1], late_hit, returning_hit],
        report_periods=[period],
    )
    user_counts = rows(
        active_users_by_device(spark, new_data_dir, run),
        "date",
        "mtd_users",
        "users_30d",
    )
    assert user_counts[-1] == (day("2021-04-08"), 1, 4)
    assert rows(period_users(spark, new_data_dir, run), "lm_users", "cd_users") == [
        (3, 1)
    ]


def test_reload_removes_withdrawn_hits_only_within_date_range(spark, tmp_path, run):
    visitor_days(spark, write_tables(tmp_path / "old", hits=MARCH_HITS), run)
    repair_options = RepairOptions(
        reload=DateRange(day("2021-03-21"), day("2021-03-22"))
    )
    corrected_dir = write_tables(tmp_path / "new", hits=MARCH_HITS[-1:])
    stored_df = visitor_days(spark, corrected_dir, replace(run, mending=repair_options))
    assert rows(stored_df, "user_id") == [(20,), (22,)]
