"""Top-N per group and consecutive row numbering, without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import ColumnOrName
from footfall.session import create_small_df, staged

# `monotonically_increasing_id` stores the row offset in the low bits and the partition id above it.
_ROW_OFFSET_BITS = 33


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based `rank` column.

    Spark applies the limit in each task before the shuffle, so even a large group shuffles at most
    `limit` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def number_rows(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add a consecutive, 0-based `row_no` column. `order_by` must define a total order.

    Rows are range-partitioned and numbered within each partition. The sorted data is staged because
    recomputing the sort may change the partition boundaries. Only the partition sizes are collected
    to the driver.
    """
    sorted_df = staged(
        df.orderBy(*order_by).withColumn("sort_id", F.monotonically_increasing_id()),
        "sorted",
    ).withColumn("range_no", F.shiftright("sort_id", _ROW_OFFSET_BITS))
    offsets, rows_before = [], 0
    for partition_id, row_count in sorted(
        sorted_df.groupBy("range_no").count().collect()
    ):
        offsets.append(
            {
                "range_no": partition_id,
                "shift": rows_before - (partition_id << _ROW_OFFSET_BITS),
            }
        )
        rows_before += row_count
    offsets_df = create_small_df(
        df.sparkSession, offsets, "range_no bigint, shift bigint"
    )
    return sorted_df.join(offsets_df, "range_no").selectExpr(
        *df.columns, "sort_id + shift AS row_no"
    )
