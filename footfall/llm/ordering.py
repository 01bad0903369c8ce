"""Distributed prefix sums and id range partitioning that avoid moving all rows to one task."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.tasks import batch_udf
from footfall.session import staged


def exclusive_prefix_sum(
    value_col: str, order_by: Sequence[str | Column], partition_by: Sequence[str] = ()
) -> Column:
    """Sum `value_col` over the preceding rows of a window partition, which must fit in one task."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value_col).over(window), F.lit(0))


def with_prefix_sums(
    df: DataFrame, group_col: str, order_col: str, value_col: str
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value_col` within groups of any size.

    Rows are range-partitioned, so a large group spans many partitions. Each partition's local sums
    are offset by the totals of the preceding partitions. The partitioned data is staged because
    recomputing it may sample different range boundaries.
    """
    partitioned = df.repartitionByRange(group_col, order_col).withColumn(
        "range_no", F.spark_partition_id()
    )
    ranges = staged(partitioned, "ranges")
    range_totals = ranges.groupBy(group_col, "range_no").agg(
        F.sum(value_col).alias(value_col)
    )
    range_offset = exclusive_prefix_sum(value_col, ["range_no"], [group_col]).alias(
        "carried"
    )
    return (
        ranges.join(
            range_totals.select(group_col, "range_no", range_offset),
            [group_col, "range_no"],
        )
        .withColumn(
            "before",
            F.col("carried")
            + exclusive_prefix_sum(value_col, [order_col], [group_col, "range_no"]),
        )
        .select(*df.columns, "before")
    )


def compute_range_bounds(df: DataFrame, column: str, num_ranges: int) -> list[int]:
    """Split an integer column into at most `num_ranges` balanced ranges and return each maximum."""
    ranges = df.select(column).dropna().repartitionByRange(num_ranges, column)
    with_range_no = ranges.withColumn("range_no", F.spark_partition_id())
    return sorted(
        bound for _, bound in with_range_no.groupBy("range_no").max(column).collect()
    )


def range_index(column: str, upper_bounds: Sequence[int]) -> Column:
    """Return the zero-based index of the range containing each value. Nulls go in the last range."""
    split_points = np.array(upper_bounds[:-1], np.int64)

    def find_range(values: pa.Array) -> pa.Array:
        filled = values.cast(pa.int64()).fill_null(np.iinfo(np.int64).max)
        return pa.array(np.searchsorted(split_points, filled.to_numpy()), pa.int32())

    return batch_udf(find_range, "int")(column)
