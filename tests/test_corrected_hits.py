"""Tests that corrections match a full reload after hit files arrive late, change or are deleted."""

from dataclasses import replace

import pytest

from footfall.cli import main
from footfall.jobs.traffic.corrections import correct_hits
from footfall.sinks.warehouse import read_warehouse_table
from tests.support import (
    day,
    make_hit,
    rows,
    write_file,
)


def read_comparable_table(spark, run, name):
    if name != "approx_active_users":
        return read_warehouse_table(spark, run.path(spark, name))
    sketches_df = read_warehouse_table(spark, run.path(spark, "user_sketches"))
    return sketches_df.selectExpr("date", "view_name", "hll_sketch_estimate(sketch)")


def test_hit_moves_to_new_date_when_replaced_file_changes_timestamp(
    spark, tmp_path, run
):
    for date in ("2021-01-04", "2021-01-05"):
        hits = [make_hit(1, "2021-01-04 10:00"), make_hit(2, f"{date} 10:00")]
        write_file(tmp_path / "hits.parquet" / "replaced", "hits", hits)
        correct_hits(spark, tmp_path, run, {})
    stored_rows = rows(read_comparable_table(spark, run, "hits"), "hit_id", "date")
    assert stored_rows == [(1, day("2021-01-04")), (2, day("2021-01-05"))]
