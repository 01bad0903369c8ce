"""Tests for write costs: rows per task and the number of shuffles of full hit rows."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

from footfall.jobs.audience.erasure import erase_visitors
from footfall.jobs.traffic.ingest import hit_table, ingest_hits, withdraw_hits
from footfall.operators.joins import anti_join_stored
from footfall.session import bounded_tasks, session_option
from footfall.sinks.layouts import partition_by_month
from footfall.sinks.table import Table
from footfall.sources.tables import Inputs
from tests.support import (
    list_data_files,
    make_df,
    make_hit,
    parse_timestamp,
    rows,
    write_file,
    write_tables,
)

ADVISORY_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@contextmanager
def shuffles_of(spark, column):
    """Capture shuffles that include `column` in Parquet writes, with auto-broadcast disabled."""
    original_parquet = DataFrameWriter.parquet
    shuffles = []

    def record_and_write(writer, *args, **kwargs):
        query_execution = writer._df._jdf.queryExecution()
        plan = spark._jvm.PythonSQLUtils.explainString(query_execution, "formatted")
        shuffles.extend(re.findall(rf"\) Exchange\nInput .*\b{column}#", plan))
        original_parquet(writer, *args, **kwargs)

    no_broadcasts = session_option(spark, "spark.sql.autoBroadcastJoinThreshold", -1)
    with no_broadcasts, pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield shuffles


def make_visitor_hits(user_ids, date="2021-01-05"):
    return [make_hit(user_id, f"{date} 10:00", user_id=user_id) for user_id in user_ids]


def test_large_partition_is_sorted_by_multiple_tasks(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), partition_by_month(), ("date",))
    ids_df = spark.range(350_000, numPartitions=10)
    table.append(
        ids_df.selectExpr("DATE '2021-01-05' AS date", "sha2(string(id), 512) AS text")
    )
    rows_per_file_df = (
        spark.read.parquet(table.path).groupBy("_metadata.file_name").count()
    )
    row_counts = [count for (count,) in rows(rows_per_file_df, "count")]
    assert sum(row_counts) == 350_000 and max(row_counts) <= 175_000


@pytest.mark.parametrize(
    ("own", "within"), [("1kb", 1024), ("8M", 8 << 20), ("1g", 16 << 20)]
)
def test_bounded_tasks_never_increases_advisory_partition_size(spark, own, within):
    session = spark.newSession()
    session.conf.set(ADVISORY_SIZE_SETTING, own)
    with bounded_tasks(session):
        assert session.conf.get(ADVISORY_SIZE_SETTING) == str(within)
    assert session.conf.get(ADVISORY_SIZE_SETTING) == own


def test_hits_are_shuffled_once_into_ranges_of_bounded_size(
    spark, tmp_path, run, monkeypatch
):
    monkeypatch.setattr("footfall.sinks.table._ROWS_PER_RANGE", 20)
    data_dir = write_tables(tmp_path / "data", hits=2 * make_visitor_hits(range(200)))
    with shuffles_of(spark, "payload") as shuffles:
        stored_df = ingest_hits(spark, data_dir, run)
    assert (
        rows(stored_df, "hit_id") == [(hit_id,) for hit_id in range(200)]
        and len(shuffles) == 1
    )
    rows_per_file_df = (
        spark.read.parquet(hit_table(spark, run).path)
        .groupBy("_metadata.file_name")
        .count()
    )
    assert max(rows(rows_per_file_df, "count")) <= (15,)


def test_erasure_and_reingestion_do_not_shuffle_full_hit_rows(spark, tmp_path, run):
    hits = make_visitor_hits(range(4)) + make_visitor_hits([4], "2021-01-06")
    ingest_hits(spark, write_tables(tmp_path / "first", hits=hits), run)
    requests_df = make_df(spark, "user_id bigint", [(1,), (4,)])
    with shuffles_of(spark, "payload") as shuffles:
        assert erase_visitors(
            spark, run, requests_df, parse_timestamp("2021-02-01")
        ) == {"hits": 2}
        stored_df = ingest_hits(spark, write_tables(tmp_path / "again", hits=hits), run)
    assert rows(stored_df, "hit_id") == [(0,), (2,), (3,)] and not shuffles


@pytest.mark.parametrize(("known", "most"), [(0, 9), (1, 9), (5, 9), (5, 0)])
def test_anti_join_stored_returns_unmatched_rows(spark, monkeypatch, known, most):
    monkeypatch.setattr("footfall.operators.joins._BROADCAST_KEYS", most)
    batch_df = make_df(
        spark, "text string, id bigint", [("a", n) for n in (None, 0, 1, 2, 3, 4, 5, 5)]
    )
    stored_df = spark.range(known).union(spark.range(known))
    expected = [("a", n) for n in (*range(known, 6), 5, None)]
    assert rows(anti_join_stored(batch_df, stored_df, ["id"])) == expected


def test_withdrawing_file_rewrites_affected_partitions_once(spark, tmp_path, run):
    landing_dir = tmp_path / "landing a+b"
    table = hit_table(spark, run)
    inputs = Inputs("", {"hits": str(landing_dir)})
    write_file(
        landing_dir / "stays",
        "hits",
        make_visitor_hits([0, 1, 1]) + make_visitor_hits([5], "2021-01-07"),
    )
    write_file(
        landing_dir / "goes",
        "hits",
        make_visitor_hits([1, 2]) + make_visitor_hits([3], "2021-01-06"),
    )
    ingest_hits(spark, inputs, run)
    (landing_dir / "goes").unlink()
    with shuffles_of(spark, "payload") as shuffles:
        withdraw_hits(spark, inputs, run)
    assert rows(table.read(), "hit_id") == [(0,), (1,), (5,)] and len(shuffles) == 1
    assert all(name.startswith("date=") for name in list_data_files(table.path))
