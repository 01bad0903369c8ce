"""Tests that stream-driven daily loads match batch results and rebuild only affected dates."""

import random

import pytest

from footfall.cli import main
from footfall.plans.target import LoadTarget
from footfall.registry import AFFECTED_DATES_BY_LOAD
from footfall.sinks.warehouse import read_warehouse_table
from tests.support import (
    day,
    make_hit,
    rows,
    stopping,
    write_file,
)

# Loads share streams, as in production. Each group includes a load with a wider affected date range.
LOAD_GROUPS = [tuple(AFFECTED_DATES_BY_LOAD)[start::4] for start in range(4)]


def read_comparable_table(spark, run, load_name):
    table_name = "user_sketches" if load_name == "approx_active_users" else load_name
    stored_df = read_warehouse_table(spark, run.path(spark, table_name)).drop("sketch")
    return stored_df.select(sorted(stored_df.columns))


def test_late_hit_overwrites_only_affected_dates_exactly_once(spark, tmp_path, run):
    landing = tmp_path / "landing"
    load_names = ("page_type_views", "active_users_total")
    command = [
        "follow",
        *load_names,
        "--landing",
        str(landing),
        "--warehouse",
        run.warehouse,
    ]
    dates = ("2020-12-31", "2021-01-30", "2021-01-31", "2021-02-01")
    write_file(
        landing / "0",
        "hits",
        [make_hit(n, f"{date} 10:00") for n, date in enumerate(dates)],
    )
    assert main(command) == 0
    initial_audit_rows = rows(run.audit(spark).read())

    late_hit = make_hit(9, "2021-01-01 10:00", user_id=2, page_path="/cart/")
    write_file(landing / "1", "hits", [late_hit, make_hit(0, f"{dates[0]} 10:00")])
    with stopping(LoadTarget, "follow", after_calls=1):
        main(command)
    assert main(command) == 0

    user_counts = rows(
        read_comparable_table(spark, run, "active_users_total"),
        "date",
        "mtd_users",
        "users_30d",
    )
    assert [counts for _, *counts in user_counts] == [
        [1, 1],
        [1, 2],
        [2, 2],
        [2, 1],
        [1, 1],
    ]
    audit_rows = rows(run.audit(spark).read())
    new_audit_rows = (
        row
        for row in audit_rows
        if row[0] in load_names and row not in initial_audit_rows
    )
    assert [
        (job, str(date), status) for job, _, date, status, *_ in new_audit_rows
    ] == [
        ("active_users_total", "2021-01-01", "Ack"),
        ("active_users_total", "2021-01-30", "Ack"),
        ("active_users_total", "2021-01-31", "Ack"),
        ("active_users_total", "None", "Nack"),
        ("page_type_views", "2021-01-01", "Ack"),
    ]
