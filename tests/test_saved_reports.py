"""Tests that user-defined reports are materialized as daily tables, like built-in reports."""

import json
from dataclasses import replace

import pytest

from footfall.cli import main
from footfall.jobs.traffic.saved_reports import SavedReport, read_saved_reports
from footfall.plans.target import LoadAbortedError
from footfall.sinks.warehouse import read_warehouse_table
from footfall.streaming.daily_loads import days_of_first_visits, own_days
from tests.support import list_data_files, day, make_hit, rows, write_file, write_tables

SIGNUPS = {
    "name": "signups_daily",
    "dimensions": ["date"],
    "metrics": ["sessions", "signups"],
    "filters": [{"column": "device", "operator": "exact", "values": ["mobile"]}],
    "goals": [{"name": "signups", "reached_by": 3}],
    "restated_days": 2,
}
NEW_SHARE = {
    "name": "new_share_daily",
    "dimensions": ["date"],
    "metrics": ["users", "new_share"],
    "ratios": [{"name": "new_share", "numerator": "new_users", "denominator": "users"}],
}


def saved(tmp_path, *definitions):
    (tmp_path / "saved.json").write_text(json.dumps(definitions))
    return tmp_path / "saved.json"


@pytest.mark.parametrize(
    "change, reason",
    [
        ({"name": "../hits"}, "not a name"),
        ({"dimensions": ["month"]}, "needs the dimension date"),
        ({"dimensions": ["date", "colour"]}, "unknown dimension colour"),
        ({"metrics": ["signins"]}, "unknown metric signins"),
        ({"order": ["date"]}, "neither days nor an order"),
        ({"restated_days": -1}, "cannot restate"),
        ({"gaols": []}, "malformed"),
        ({"goals": [{"name": "signups"}]}, "malformed"),
    ],
)
def test_rejects_invalid_report_definition(change, reason):
    with pytest.raises(ValueError, match=reason):
        SavedReport.parse(SIGNUPS | change)


def test_rejects_duplicate_job_names(tmp_path, capsys):
    with pytest.raises(ValueError, match="defined twice"):
        read_saved_reports(saved(tmp_path, SIGNUPS, SIGNUPS))
    conflicting_file = saved(tmp_path, SIGNUPS | {"name": "faq_events"})
    with pytest.raises(SystemExit):
        main(
            f"load --saved {conflicting_file} --data= --warehouse= --run-date 2021-01-06".split()
        )
    assert "faq_events already names a built-in job" in capsys.readouterr().err


def test_hits_affect_other_days_only_in_reports_using_new_users():
    assert SavedReport.parse(SIGNUPS).reach is own_days
    assert SavedReport.parse(NEW_SHARE).reach is days_of_first_visits


def test_restates_recent_days_and_rejects_changed_definition(spark, tmp_path, run):
    def run_nightly_load(date, hits):
        data_dir = write_tables(tmp_path / date, hits=hits)
        path_args = f"--saved {saved(tmp_path, SIGNUPS)} --data {data_dir} --warehouse {run.warehouse}"
        assert main(f"load signups_daily {path_args} --run-date {date}".split()) == 0
        stored = read_warehouse_table(spark, run.path(spark, "signups_daily"))
        return [counts for _, *counts in rows(stored, "date", "sessions", "signups")]

    visits = [make_hit(n, f"2021-01-0{n} 10:00", device="mobile") for n in (4, 5)]
    signups = [
        visit | {"hit_id": 10 + visit["hit_id"], "goal_ids": [3]} for visit in visits
    ]
    assert run_nightly_load(
        "2021-01-05", [*visits, make_hit(1, "2021-01-04 15:00")]
    ) == [[1, 0], [1, 0]]
    assert run_nightly_load("2021-01-06", visits + signups) == [[1, 0], [1, 1]]

    files_before = list_data_files(run.path(spark, "signups_daily"))
    changed_report = SavedReport.parse(
        SIGNUPS | {"goals": [{"name": "signups", "reached_by": 4}]}
    )
    with pytest.raises(LoadAbortedError, match="another request or job"):
        changed_report.load(spark, tmp_path / "2021-01-06", run)
    assert list_data_files(run.path(spark, "signups_daily")) == files_before


def test_new_user_ratio_uses_history_before_load_window(spark, tmp_path, run):
    hits = [make_hit(1, "2021-01-01 10:00"), make_hit(2, "2021-01-02 10:00", user_id=2)]
    hits += [
        make_hit(3, "2021-01-03 10:00"),
        make_hit(4, "2021-01-03 10:00", user_id=3),
    ]
    write_file(tmp_path / "hits.parquet", "hits", hits)
    for date in ("2021-01-04", "2021-01-05"):
        stored = SavedReport.parse(NEW_SHARE).load(
            spark, tmp_path, replace(run, date=day(date))
        )
    assert [share for *_, share in rows(stored)] == [1.0, 1.0, 0.5]
