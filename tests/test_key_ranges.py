"""Tests for data skipping: keyed tables scan and join only layers with overlapping key ranges."""

import json

from footfall.operators.selection import Selection
from footfall.sinks.key_ranges import key_ranges_overlap, merge_key_ranges
from footfall.sinks.keyed import KeyedTable
from footfall.sinks.notes import read_note, write_note
from tests.support import day, make_df, rows


def get_scanned_layers(df):
    return {path.split("/")[-3] for path in df.inputFiles()}


def test_key_ranges_merge_across_groups_and_any_disjoint_column_prevents_overlap():
    ranges = merge_key_ranges(
        ["id", "name"], [([3, 5], [None, None]), ([-1, 4], [None, None])]
    )
    assert ranges == {"id": [-1, 5]} and merge_key_ranges(["id"], []) == {}
    assert key_ranges_overlap(ranges, {"id": [5, 9]}) and key_ranges_overlap(
        ranges, {"other": [9, 9]}
    )
    assert not key_ranges_overlap(
        ranges | {"day": [1, 2]}, {"id": [0, 0], "day": [3, 4]}
    )


def test_layers_are_pruned_by_date_and_tombstones_still_apply(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ("date", "id"))
    schema = "date date, id long, n int"
    day1, day2 = day("2021-01-01"), day("2021-01-02")
    for date in (day1, day2):
        table.replace(make_df(spark, schema, [(date, 1, 0), (date, 2, 0)]))
    assert "Join" not in table.read()._jdf.queryExecution().optimizedPlan().toString()

    table.replace(
        make_df(spark, schema, [(day2, 1, 5)]), make_df(spark, schema, [(day2, 2, 0)])
    )
    day1_df = table.lookup(Selection(make_df(spark, "date date", [(day1,)])))
    assert get_scanned_layers(day1_df) == {"by_layer=0"}
    assert rows(table.lookup(Selection(make_df(spark, "id int", [(2,)])))) == [
        (day1, 2, 0)
    ]
    assert rows(table.read(), "id", "n") == [(1, 0), (1, 5), (2, 0)]


def test_lookup_handles_long_strings_mismatched_types_and_missing_key_ranges(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ("name", "id"))
    prefix = "é" * 200
    keys = [(prefix + "b", 10), (prefix + "a", 9), ("😀", 9)]
    for key in keys:
        table.replace(make_df(spark, "name string, id long", [key]))
    assert rows(
        table.lookup(Selection(make_df(spark, "name string", [keys[1][:1]])))
    ) == [keys[1]]
    assert rows(table.lookup(Selection(make_df(spark, "id string", [("10",)])))) == [
        keys[0]
    ]

    metadata = json.loads(read_note(spark, f"{tmp_path}/_layers"))
    metadata["layers"] = [layer[:4] for layer in metadata["layers"]]
    write_note(spark, f"{tmp_path}/_layers", json.dumps(metadata))
    matched_df = table.lookup(Selection(make_df(spark, "name string", [("😀",)])))
    assert rows(matched_df) == [keys[2]] and len(get_scanned_layers(matched_df)) == 3
