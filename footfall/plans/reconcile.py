"""Reconcile previously loaded row counts against the source."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.shaping import union_by_name, sum_by
from footfall.plans.target import LoadTarget
from footfall.sinks.audit import AuditRecord, Mode, Status

# Maximum fraction of a day's source rows that may be missing from the target table.
DEFAULT_TOLERANCE = 0.001


def compare_counts(
    source_df: DataFrame,
    stored_df: DataFrame,
    series_columns: Sequence[str],
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return `source_rows`, `stored_rows`, `is_short` and `blocks_load` per `date` and series.

    `is_short` is true when the fraction of missing source rows exceeds `tolerance`; extra stored
    rows are allowed. `blocks_load` is true when that date is also the latest stored for its series.
    """
    keys = ["date", *series_columns]
    tagged_dfs = [
        source_df.selectExpr(*keys, "1 AS source_rows"),
        stored_df.selectExpr(*keys, "1 AS stored_rows"),
    ]
    counts_df = sum_by(union_by_name(tagged_dfs), keys, ["source_rows", "stored_rows"])
    max_missing_rows = F.col("source_rows") * F.lit(Decimal(str(tolerance)))
    is_short = F.expr("source_rows - stored_rows") > max_missing_rows
    last_stored = F.expr("max(if(stored_rows > 0, date, NULL))").over(
        Window.partitionBy(*series_columns)
    )
    return counts_df.withColumns(
        {
            "is_short": is_short,
            "blocks_load": is_short & last_stored.eqNullSafe(F.col("date")),
        }
    )


def block_series(target: LoadTarget, incomplete_days_df: DataFrame) -> set[str]:
    """Log an audit failure for each given `compare_counts` row and return the affected series."""
    blocking_rows = incomplete_days_df.select(
        target.series_label().alias("series"), "date", "source_rows", "stored_rows"
    ).collect()
    target.audit.append(
        AuditRecord(
            target.job,
            Status.NACK,
            Mode.CONSISTENCY,
            "the last stored day has too few rows; reload it before going on",
            series=row.series or None,
            batch_date=row.date,
            source_rows=row.source_rows,
            stored_rows=row.stored_rows,
        )
        for row in blocking_rows
    )
    return {row.series for row in blocking_rows}
