"""Transformations that conform report rows to their warehouse table schemas."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.numbers import ratio
from footfall.functions.text import (
    NOT_SET,
    truncate_text,
    split_part_at,
    split_literal,
    strip,
)


def cut_text(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Truncate each given column to its width in code points. Rows are not re-aggregated."""
    return df.withColumns(
        {name: truncate_text(name, width) for name, width in widths.items()}
    )


def clean_text(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Trim leading and trailing whitespace from each given column and truncate it to its width."""
    return df.withColumns(
        {name: truncate_text(strip(name), width) for name, width in widths.items()}
    )


def replace_not_set(
    df: DataFrame, columns: Sequence[str], value: str | None
) -> DataFrame:
    """Replace ``(not set)`` with `value`, for tables that encode missing dimensions differently."""
    return df.replace({NOT_SET: value}, subset=list(columns))


def derive_rates(df: DataFrame, rates: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add ratio columns from `rates`, a mapping of output name to (numerator, denominator)."""
    return df.withColumns({name: ratio(*operands) for name, operands in rates.items()})


def sum_by(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum `measures` grouped by `keys`, treating nulls as zero."""
    sums = (F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures)
    return df.groupBy(*keys).agg(*sums)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_parsed(df: DataFrame, name: str, parse_expr: Column) -> DataFrame:
    """Add the column `name` and drop rows where it is null, evaluating `parse_expr` only once.

    With a plain `withColumn`, the optimizer would inline the expression in every downstream filter.
    """
    return df.withColumn(name, F.explode(F.array(parse_expr))).filter(
        f"{name} IS NOT NULL"
    )


def explode_delimited(df: DataFrame, column: str, separator: str) -> DataFrame:
    """Explode `column` into one row per token, keeping empty and duplicate tokens.

    A null value produces no rows.
    """
    return df.withColumn(column, F.explode(split_literal(column, separator)))


def explode_query_params(df: DataFrame, url_col: str) -> DataFrame:
    """Explode a URL's query string into `param_name` and `param_value` rows, without decoding.

    The query string is the text between the first ``?`` and the next. A parameter without ``=``
    has a null value.
    """
    tokens = explode_delimited(
        df.withColumn("param", split_part_at(url_col, "?", 1)), "param", "&"
    )
    parts = split_literal("param", "=", 2)
    params = tokens.withColumns(
        {"param_name": F.get(parts, 0), "param_value": F.get(parts, 1)}
    )
    return params.drop("param")
