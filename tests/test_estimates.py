"""Tests that sketch and sample estimates stay within their stated error bounds."""

import math

import pytest

from footfall.jobs.audience import estimates
from footfall.sql_definitions import definition
from tests.support import rows, run_sql


@pytest.fixture(params=["messy_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def local_hits(data_dir, columns):
    return run_sql(data_dir, definition("local_hits")).select(columns).fetchall()


def test_sketch_error_and_size_are_bounded_at_one_million_users(spark):
    hits_df = spark.range(1_000_000).selectExpr("id AS user_id", "'Web' AS view_name")
    hits_df = hits_df.selectExpr(
        "*", "date_add(DATE '2021-03-31', int(user_id % 2)) AS date"
    )
    sketches_df = estimates.daily_user_sketches(hits_df)
    assert all(len(sketch) < 20_000 for (sketch,) in rows(sketches_df, "sketch"))
    last_day_row = rows(estimates.estimate_active_users(sketches_df))[-1]
    assert last_day_row[2:] == pytest.approx((500_000, 500_000, 1_000_000), rel=0.05)
