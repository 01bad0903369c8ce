"""Tests for JDBC reads and writes against a database embedded in the test JVM."""

import pytest

from footfall.functions.dates import ALL_DAYS, DateRange
from footfall.jobs.shop.categories import root_categories
from footfall.sinks.relational import RelationalTable
from footfall.sources.jdbc import Database, JdbcPartitioning, create_embedded_database
from footfall.sources.tables import read_table
from tests.support import day, with_failing_column, make_df, rows

SCHEMA = "date date, note string"
DAYS = [day("2021-01-01"), day("2021-01-02"), day("2021-01-03")]


@pytest.fixture
def database(spark):
    return create_embedded_database(spark)


def test_partitioned_read_returns_null_and_out_of_bounds_rows_exactly_once(
    spark, database
):
    values = [(-99,), (0,), (5,), (10,), (99,), (None,)]
    database.append(make_df(spark, "n bigint", values), "numbers", {"n": "BIGINT"})
    partitioned_df = database.read_query(
        spark, "SELECT * FROM numbers", JdbcPartitioning("n", 0, 10, 3)
    )
    assert partitioned_df.rdd.getNumPartitions() == 3
    assert rows(partitioned_df) == values


def test_replace_days_overwrites_only_given_date_range(spark, database):
    database.replace_days(
        make_df(spark, SCHEMA, [(date, "old") for date in DAYS]), "t", ALL_DAYS
    )
    new_df = make_df(spark, SCHEMA, [(DAYS[0], "ignored"), (DAYS[1], None)])
    for _ in range(2):
        database.replace_days(new_df, "t", DateRange(DAYS[1], DAYS[2]))
        assert rows(database.read_table(spark, "t")) == [
            (DAYS[0], "old"),
            (DAYS[1], None),
        ]


class DuplicateInsertTable(Database):
    """Inserts every row twice to simulate tasks being retried after they commit."""

    def append(self, df, table, column_types=None):
        super().append(df.union(df), table, column_types)


def test_failed_or_retried_task_leaves_table_unchanged(spark, database):
    old_df, new_df = (
        make_df(spark, SCHEMA, [(DAYS[0], note)]) for note in ("old", "new")
    )
    database.replace_days(old_df, "t", ALL_DAYS)
    with pytest.raises(Exception, match="made-up failure"):
        database.replace_days(with_failing_column(new_df, "note"), "t", ALL_DAYS)
    with pytest.raises(RuntimeError, match="2 rows were staged"):
        DuplicateInsertTable(database.url).replace_days(new_df, "t", ALL_DAYS)
    assert rows(database.read_table(spark, "t")) == rows(old_df)
    user_tables_query = "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    assert rows(database.read_query(spark, user_tables_query)) == [("T",)]


def test_full_and_partial_updates_modify_rows_without_inserting(spark, database):
    schema = "id int, note string, n int"
    long_text = "😀 " * 40_000
    database.append(make_df(spark, schema, [(n, "old", n) for n in (1, 2, 3)]), "t")
    database.update(make_df(spark, schema, [(1, None, 7), (9, "new", 9)]), "t", "id")
    partial_updates_df = make_df(spark, schema, [(2, None, 8), (3, long_text, None)])
    database.update(partial_updates_df, "t", "id", keep_if_null=True)
    assert rows(database.read_table(spark, "t")) == [
        (1, None, 7),
        (2, "old", 8),
        (3, long_text, 3),
    ]


def test_slices_are_replaced_by_exact_view_name(spark, database, tmp_path):
    column_types = {"date": "DATE", "view": "STRING", "n": "INT"}
    views = ["Web", "Web ", "web", "'"]
    table = RelationalTable(
        spark, database, "t", column_types, str(tmp_path), ("view",)
    )
    table.prepare()
    schema = "date date, view string, n int"
    old_rows = [(date, view, 1) for date in DAYS[:2] for view in views]
    table.replace_slices(make_df(spark, schema, old_rows), ["date", "view"])
    new_rows = [(DAYS[0], "Web", 2)] * 2
    for _ in range(2):
        table.replace_slices(make_df(spark, schema, new_rows), ["date", "view"])
        assert rows(table.read()) == sorted(old_rows[1:] + new_rows)
