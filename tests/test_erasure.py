"""Tests for permanent erasure of all stored visitor data, and for lookup and deletion by key."""

from pathlib import Path

import pyarrow.parquet as pq

from footfall.cli import main
from footfall.operators.selection import Selection
from footfall.registry import STREAMS
from footfall.sinks.keyed import KeyedTable
from tests.support import list_data_files, make_df, make_hit, parse_timestamp, rows
from tests.test_arrivals import corrupt_file_rows

CUTOFF = parse_timestamp("2021-03-15 10:15")
VISITOR_LOADS = ("ingest_hits", "visitor_profiles", "visitor_days", "visitor_slots")
VISITOR_STREAMS = [stream for stream in STREAMS.values() if "user_id" in stream.reads]
HITS = [
    make_hit(1, "2021-03-01 10:00", user_id=7, hit_type="promo_click"),
    make_hit(2, "2021-03-01 10:01", user_id=7, hit_type="purchase"),
    make_hit(3, "2021-03-02 10:00", user_id=7, view_name="App"),
    make_hit(4, "2021-03-02 10:00", user_id=1, page_path="/kept"),
    make_hit(5, "2021-03-15 10:10", user_id=8, page_path="/before"),
    make_hit(6, "2021-03-15 10:15", user_id=8, page_path="/after"),
]


def find_files_containing(root_dir: str, column: str, value: object) -> set[str]:
    """Return the Parquet files, including hidden ones, where `column` contains `value`."""
    tables = (
        (name, pq.ParquetFile(Path(root_dir, name)).read())
        for name in list_data_files(root_dir)
    )
    return {
        name for name, table in tables if value in table.to_pydict().get(column, [])
    }


def keys(spark, column, *values):
    return make_df(spark, f"{column} int", zip(values))


def test_single_key_lookup_merge_and_erase_skip_unrelated_files(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ("id",))
    table.replace(spark.range(1000).selectExpr("id", "0 AS n"))
    unrelated_files = list_data_files(tmp_path) - find_files_containing(
        table.path, "id", 5
    )
    for name in unrelated_files:
        corrupt_file_rows(tmp_path / name)
    assert len(unrelated_files) == 7

    def count_rows_per_key(stored_df, updates_df):
        return (
            stored_df.union(updates_df)
            .groupBy("id")
            .count()
            .selectExpr("id", "int(count) AS n")
        )

    selection = Selection(keys(spark, "id", 5))
    table.merge(make_df(spark, "id long, n int", [(5, 0)]), count_rows_per_key)
    assert rows(table.lookup(selection)) == [(5, 2)]
    assert table.erase(selection) == 1
    assert rows(table.lookup(selection)) == [] and unrelated_files < list_data_files(
        tmp_path
    )


def test_deleted_keys_stay_hidden_and_erase_also_purges_unused_layers(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ("id",))
    schema = "id int, n int"
    expected = dict.fromkeys(range(20), 0)
    table.replace(make_df(spark, schema, expected.items()))
    for n in range(1, 12):
        table.replace(
            make_df(spark, schema, [(0, n), (20 + n, n)]), keys(spark, "id", 0, n)
        )
        expected |= {0: n, 20 + n: n}
        del expected[n]
        assert rows(table.read()) == sorted(expected.items())
    assert len(find_files_containing(table.path, "id", 0)) > 4
    assert table.erase(Selection(keys(spark, "id", 0, 1))) == 1
    assert not find_files_containing(table.path, "id", 0) and not find_files_containing(
        table.path, "id", 1
    )
    assert rows(table.read()) == sorted(expected.items())[1:]
