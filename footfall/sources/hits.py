"""Read hits from either raw deliveries or the ingested table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.dates import ALL_DAYS, DateRange
from footfall.operators.hits import assign_local_day, mark_distinct, view_filter
from footfall.sources.tables import DataDir, read_table

_INGESTION_COLUMNS = ("date", "days_late")


def read_hits(
    spark: SparkSession,
    data_dir: DataDir,
    days: DateRange = ALL_DAYS,
    views: Sequence[str] = (),
) -> DataFrame:
    """Read the hits for the given local days and views (all views by default), with their `date`.

    Raw deliveries are filtered by a range on `ts` and may contain duplicates. The ingested table is
    partition-pruned by date and already deduplicated, which saves downstream steps a shuffle.
    """
    hits = read_table(spark, data_dir, "hits", optional=_INGESTION_COLUMNS).filter(
        view_filter(views)
    )
    if set(_INGESTION_COLUMNS) <= set(hits.columns):
        return mark_distinct(hits.filter(days.holds("date")))
    return assign_local_day(hits.filter(days.holds_instant("ts")))
