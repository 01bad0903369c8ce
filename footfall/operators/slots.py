"""Time slots and bounded-size chunks, used to distribute one visitor's hits across tasks.

Both are numbered in hit order: by `ts`, then by `hit_id`.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.functions import ColumnOrName
from footfall.functions.dates import time_slot
from footfall.operators.hits import VISITOR_KEY, deduplicate_hits
from footfall.session import staged

# Must be a power of two so that no chunk spans two partitions of `monotonically_increasing_id`.
MAX_CHUNK_ROWS = 512


def with_slot(hits: DataFrame, length: dt.timedelta) -> DataFrame:
    """Add `slot`, the time bucket of size `length` that contains each hit."""
    return hits.withColumn("slot", time_slot("ts", length))


def with_ordered_chunks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `piece`, a chunk id that increases with `order_by`, which must be a total ordering.

    Rows are range-partitioned evenly regardless of key skew, and each chunk has at most
    `MAX_CHUNK_ROWS` rows. The result is staged because recomputing the sort could produce
    different partition boundaries.
    """
    chunk_id = F.expr(f"monotonically_increasing_id() DIV {MAX_CHUNK_ROWS}")
    return staged(df.orderBy(*order_by).withColumn("piece", chunk_id), "pieces")


def assign_ordering_slots(
    hits: DataFrame, *columns: ColumnOrName, length: dt.timedelta
) -> DataFrame:
    """Return deduplicated hits with `VISITOR_KEY`, `date`, `ts`, `columns` and a bounded `slot`.

    A slot spans at most `length` and lies within one chunk, so its row count stays small even for
    a traffic burst or a client with a frozen clock. Slot boundaries do not affect results.
    """
    unique_hits = deduplicate_hits(hits, *VISITOR_KEY, "date", "ts", *columns)
    chunked = with_ordered_chunks(unique_hits, [*VISITOR_KEY, "ts", "hit_id"])
    # Both ids are non-decreasing over a visitor's hits, so their sum changes whenever either does.
    return chunked.withColumn("slot", time_slot("ts", length) + F.col("piece")).drop(
        "piece"
    )


def preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    """Return a window over all preceding rows in the partition, excluding the current row."""
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_previous_value(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add `previous`, the last non-null `value_col` among preceding rows with the same `keys`.

    `order_by` must be a total ordering. Groups can be arbitrarily large: their chunks are processed
    independently, and each chunk carries a single value forward.
    """
    chunked = with_ordered_chunks(df, [*keys, *order_by])
    chunk_key = [*keys, "piece"]
    last_non_null = F.last(value_col, ignorenulls=True)
    sort_key = F.when(F.col(value_col).isNotNull(), F.struct(*order_by))
    carryover = (
        chunked.groupBy(*chunk_key)
        .agg(F.max_by(value_col, sort_key).alias(value_col))
        .select(
            *chunk_key,
            last_non_null.over(preceding_rows_window(keys, ["piece"])).alias(
                "handed_on"
            ),
        )
    )
    return (
        chunked.withColumn(
            "previous", last_non_null.over(preceding_rows_window(chunk_key, order_by))
        )
        .join(carryover, chunk_key)
        .select(*df.columns, F.coalesce("previous", "handed_on").alias("previous"))
    )
