"""Helpers for building small test inputs and comparing results. All data is synthetic."""

import datetime as dt
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.operators.hits import assign_local_day
from footfall.sources.schemas import SCHEMAS

day = dt.date.fromisoformat
parse_timestamp = dt.datetime.fromisoformat


def _to_arrow_table(records: Iterable[Mapping], schema: str) -> pa.Table:
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(schema))
    )


def make_df(spark: SparkSession, schema: str, data: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    struct = StructType.fromDDL(schema)
    records = (dict(zip(struct.names, values, strict=True)) for values in data)
    return spark.createDataFrame(_to_arrow_table(records, schema), struct)


def make_input_df(
    spark: SparkSession, table: str, records: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with an input table's schema, filling missing columns with nulls."""
    schema = SCHEMAS[table]
    return spark.createDataFrame(
        _to_arrow_table(records, schema), StructType.fromDDL(schema)
    )


def make_hit(hit_id: int, ts: str | dt.datetime, **values) -> dict:
    """Build a Web pageview for visitor 1, received at `ts`. `values` override these defaults."""
    ts = parse_timestamp(ts) if isinstance(ts, str) else ts
    defaults = {
        "received_at": ts,
        "view_name": "Web",
        "user_id": 1,
        "hit_type": "pageview",
    }
    return {"hit_id": hit_id, "ts": ts, **defaults, **values}


def make_hits_df(spark: SparkSession, hits: Iterable[Mapping]) -> DataFrame:
    """Create a hits DataFrame with the local date assigned, as the operators expect."""
    return assign_local_day(make_input_df(spark, "hits", hits))


def write_file(path: Path, table: str, records: Iterable[Mapping]) -> None:
    """Write records to a single Parquet file using an input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(records, SCHEMAS[table]), path)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are empty."""
    for table in SCHEMAS:
        write_file(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the tables in `data_dir`."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(query)


def _row_sort_key(row: tuple) -> tuple:
    rounded = (
        float(f"{value:.8g}") if isinstance(value, float) else value for value in row
    )
    return tuple((value is None, 0 if value is None else value) for value in rounded)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted row tuples, with nulls last."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def assert_same_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows are equal as multisets, allowing for floating-point rounding errors."""
    actual = rows(df)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        for left, right in zip(actual_row, expected_row, strict=True):
            is_float = isinstance(left, float) and right is not None
            matches = (
                math.isclose(left, right, abs_tol=1e-12) if is_float else left == right
            )
            assert matches, f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> int:
    """Assert that `df` matches the result of a DuckDB query, and return the row count."""
    relation = run_sql(data_dir, query)
    assert df.columns == relation.columns
    expected = relation.fetchall()
    assert_same_rows(df, expected)
    return len(expected)


def run_in_background(
    func: Callable, cases: Iterable
) -> Iterator[dict[object, Future]]:
    """Run `func` on each case in a thread pool and yield the futures, keyed by case.

    Intended for fixtures. Cases run concurrently because one small Spark job leaves cores idle.
    """
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(func, case) for case in cases}
    pool.shutdown(cancel_futures=True)


def get_selected_params(request: pytest.FixtureRequest, param_name: str) -> list:
    """Return a parameter's values for the tests selected to run in the requesting module."""
    items = (item for item in request.session.items if item.module is request.module)
    param_sets = (item.callspec.params for item in items if hasattr(item, "callspec"))
    return [params[param_name] for params in param_sets if param_name in params]


def with_failing_column(df: DataFrame, column: str) -> DataFrame:
    """Replace `column` with an expression that raises during task execution."""
    failing_expr = F.when(
        F.rand() < 2, F.raise_error(F.lit("made-up failure"))
    ).otherwise(F.col(column))
    return df.withColumn(column, failing_expr)


@contextmanager
def stopping(owner: type, method: str, after_calls: int = 0) -> Iterator[None]:
    """Patch a method to fail after `after_calls` calls, and assert the block raises that error."""
    original = getattr(owner, method)
    call_counter = count()

    def inject_failure(*args, **kwargs):
        if next(call_counter) >= after_calls:
            raise InterruptedError("made-up stop")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up stop"
    ):
        patch.setattr(owner, method, inject_failure)
        yield


def list_data_files(path: str | Path) -> set[str]:
    """Return relative paths of a table's Parquet files. Spark uses new names on every write."""
    return {str(file.relative_to(path)) for file in Path(path).rglob("*.parquet")}
