"""Tests for table write operations: what each one modifies and what it must preserve."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from footfall.functions.dates import DateRange, is_one_of
from footfall.sinks.keyed import KeyedTable
from footfall.sinks.layouts import (
    partition_by_day,
    partition_by_month,
    partition_by_value,
)
from footfall.sinks.paged import PagedExport
from footfall.sinks.table import Table
from footfall.sinks.warehouse import read_warehouse_table
from tests.support import (
    assert_same_rows,
    list_data_files,
    day,
    with_failing_column,
    make_df,
    rows,
)

SCHEMA = "id int, date date, view_name string, n int"
JAN_1 = day("2021-01-01")
JAN_2 = day("2021-01-02")
FEB_1 = day("2021-02-01")
INITIAL_ROWS = [
    (1, JAN_1, "Web", 1),
    (2, JAN_1, "App", 1),
    (3, JAN_2, "Web", 1),
    (4, FEB_1, None, 1),
]
LAYOUTS = {
    "day": partition_by_day(),
    "month": partition_by_month(),
    "day-and-view": partition_by_day() | partition_by_value("view_name"),
}


@pytest.fixture(params=LAYOUTS)
def table(request, spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), LAYOUTS[request.param])
    table.append(make_df(spark, SCHEMA, INITIAL_ROWS))
    return table


def content(table):
    return rows(table.read(), "id", "date", "view_name", "n")


def february_files(table):
    return {name for name in list_data_files(table.path) if "2021-02" in name}


def test_replace_slices_preserves_other_slices(spark, table):
    files_before = february_files(table)
    new_rows = [(5, JAN_1, "Web", 2), (6, JAN_1, "Web", 2)]
    for _ in range(2):
        table.replace_slices(make_df(spark, SCHEMA, new_rows), ["date", "view_name"])
        assert content(table) == INITIAL_ROWS[1:] + new_rows
    assert february_files(table) == files_before


def test_replace_slices_matches_null_keys_and_clears_listed_slices(spark, table):
    new_rows = [(5, FEB_1, None, 2)]
    to_clear_df = make_df(spark, SCHEMA, INITIAL_ROWS[:3])
    table.replace_slices(
        make_df(spark, SCHEMA, new_rows), ["date", "view_name"], also_clear=to_clear_df
    )
    assert content(table) == new_rows


def test_replace_where_overwrites_matching_rows_and_ignores_others(spark, table):
    files_before = february_files(table)
    predicate = DateRange(JAN_1, JAN_2).holds() & (F.col("view_name") == "Web")
    correction_df = make_df(spark, SCHEMA, [(5, JAN_1, "Web", 2), (6, JAN_1, "App", 2)])
    for _ in range(2):
        table.replace_where(correction_df, predicate)
        assert content(table) == [
            INITIAL_ROWS[1],
            INITIAL_ROWS[3],
            (5, JAN_1, "Web", 2),
        ]
    assert february_files(table) == files_before


def test_table_can_be_emptied_and_repopulated(spark, table):
    table.replace_where(
        make_df(spark, SCHEMA, []), is_one_of("date", [JAN_1, JAN_2, FEB_1])
    )
    assert content(table) == []
    table.append(make_df(spark, SCHEMA, INITIAL_ROWS))
    assert content(table) == INITIAL_ROWS


def test_empty_replace_without_matches_is_noop_before_and_after_other_writes(
    spark, table
):
    empty_df = make_df(spark, SCHEMA, [])
    in_march = DateRange(day("2021-03-01")).holds()
    table.replace_where(empty_df, in_march)
    table.replace_where(empty_df, F.col("id") == 1)
    table.append(make_df(spark, SCHEMA, INITIAL_ROWS[:1]))
    table.replace_where(empty_df, in_march)
    assert content(table) == INITIAL_ROWS


def test_update_moves_rows_across_partitions_and_never_inserts(spark, table):
    table.update(
        make_df(spark, SCHEMA, [(4, JAN_2, "App", None), (9, JAN_2, "App", 2)]), "id"
    )
    assert content(table) == [*INITIAL_ROWS[:3], (4, JAN_2, "App", None)]


def test_failed_write_leaves_table_unchanged(spark, table):
    files_before = list_data_files(table.path)
    failing_df = with_failing_column(make_df(spark, SCHEMA, INITIAL_ROWS), "n")
    writes = [
        lambda: table.append(failing_df),
        lambda: table.replace_slices(failing_df, ["date", "view_name"]),
        lambda: table.replace_where(failing_df, F.lit(True)),
        lambda: table.update(failing_df, "id"),
        lambda: table.replace_folders(failing_df),
    ]
    for write in writes:
        with pytest.raises(Exception, match="made-up failure"):
            write()
    assert content(table) == INITIAL_ROWS
    assert list_data_files(table.path) == files_before


def test_append_does_not_commit_orphaned_files_from_killed_job(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), partition_by_day())
    table.append(make_df(spark, SCHEMA, INITIAL_ROWS[:2]))
    partition_dir = f"date={JAN_1}"
    orphaned_dir = Path(
        table.path, "_temporary/0/task_202101010000_0001_m_000000", partition_dir
    )
    shutil.copytree(
        Path(table.path, partition_dir), orphaned_dir.with_name("date=2020-01-01")
    )
    table.append(make_df(spark, SCHEMA, INITIAL_ROWS[2:]))
    assert content(table) == INITIAL_ROWS


class CrashOnSwapTable(Table):
    """Simulate a crash between deleting a partition and moving its replacement into place."""

    def _overwrite(self, partitioned_df):
        shutil.rmtree(Path(self.path, "by_month=2021-01-01"))
        raise InterruptedError("made-up stop")


def test_prepare_recovers_partition_lost_in_interrupted_swap(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), partition_by_month())
    table.append(make_df(spark, SCHEMA, INITIAL_ROWS))
    new_rows = [(5, JAN_2, "Web", 2)]
    crashing_table = CrashOnSwapTable(spark, table.path, table.layout)
    with pytest.raises(InterruptedError):
        crashing_table.replace_slices(make_df(spark, SCHEMA, new_rows), ["date"])
    assert content(table) == INITIAL_ROWS[3:]
    table.prepare()
    assert content(table) == [*INITIAL_ROWS[:2], INITIAL_ROWS[3], *new_rows]


def test_truncated_note_falls_back_to_previous_version(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for text in ("first", "second", "third"):
        table.write_note("progress", text)
    assert table.read_note("progress") == "third"
    (latest_path,) = (
        path for path in tmp_path.glob("_progress.?") if b"third" in path.read_bytes()
    )
    # Truncate the file to simulate a partial write.
    latest_path.write_bytes(latest_path.read_bytes()[:-2])
    assert table.read_note("progress") == "second"


def test_keyed_table_writes_only_changed_rows_and_compacts_layers(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ("id",))
    schema = "id int, n int"
    expected = dict.fromkeys(range(1000), 0)
    table.replace(make_df(spark, schema, expected.items()))
    initial_files = list_data_files(tmp_path)
    for n in range(1, 10):
        upserts = {n % 4: n, 1000 + n: n}
        assert table.replace(make_df(spark, schema, upserts.items())) == 2
        expected |= upserts
    with pytest.raises(Exception, match="made-up failure"):
        table.merge(
            make_df(spark, schema, [(1, 99)]),
            lambda _, new_df: with_failing_column(new_df, "n"),
        )
    assert table.replace(make_df(spark, schema, [])) == 0
    assert rows(read_warehouse_table(spark, table.path)) == sorted(expected.items())
    assert (
        initial_files < list_data_files(tmp_path)
        and len(list(tmp_path.glob("by_layer=*"))) == 7
    )


def test_partition_by_value_supports_arbitrary_strings(spark, tmp_path):
    view_names = [None, "", "007", "a/b=c", "..", "وب", "x" * 500]
    records = [(n, JAN_1, name, 1) for n, name in enumerate(view_names)]
    table = Table(spark, str(tmp_path / "table"), partition_by_value("view_name"))
    for _ in range(2):
        table.replace_slices(make_df(spark, SCHEMA, records), ["view_name"])
    assert content(table) == records


def test_paged_export_writes_each_row_once_and_reads_individual_pages(spark, tmp_path):
    export = PagedExport(
        spark, str(tmp_path / "pages"), page_size=7, rows_per_folder=20
    )
    export.write(spark.range(100, numPartitions=5), [F.desc("id")])
    assert_same_rows(export.read(), [(99 - n, n, n // 7) for n in range(100)])
    assert rows(export.read_page(2), "row_no") == list(zip(range(14, 21)))
    assert rows(export.read(limit=5, offset=97), "id") == [(0,), (1,), (2,)]

    export.write(spark.range(3), ["id"])
    assert rows(export.read()) == [(0, 0, 0), (1, 1, 0), (2, 2, 0)]
