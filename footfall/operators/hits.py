"""Common preprocessing for hits: local date assignment, view filtering and deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import ColumnOrName
from footfall.functions.dates import local_day
from footfall.settings import SHOP_TIMEZONE

IS_PAGEVIEW = "hit_type = 'pageview'"
IS_PURCHASE = "hit_type = 'purchase'"

VISITOR_KEY = ("user_id", "view_name")

_DISTINCT_METADATA_KEY = "footfall.distinct"


def assign_local_day(hits: DataFrame, timezone: str = SHOP_TIMEZONE) -> DataFrame:
    """Add a `date` column with each hit's calendar day in `timezone`."""
    return hits.withColumn("date", local_day("ts", timezone))


def view_filter(views: Sequence[str]) -> Column:
    """Return a predicate matching the given views, or all rows if `views` is empty."""
    return F.col("view_name").isin(*views) if views else F.lit(True)


def mark_distinct(hits: DataFrame) -> DataFrame:
    """Flag `hit_id` as unique in its column metadata, which survives filters and projections."""
    return hits.withMetadata("hit_id", {_DISTINCT_METADATA_KEY: True})


def may_have_duplicates(hits: DataFrame) -> bool:
    """Return True unless `hit_id` has been flagged as unique by `mark_distinct`."""
    return not hits.schema["hit_id"].metadata.get(_DISTINCT_METADATA_KEY, False)


def deduplicate_hits(hits: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one row per hit, with `hit_id` and `columns`.

    Duplicates are identical rows, so projecting first is safe and reduces the shuffle size. The
    shuffle key includes `hit_id`, which avoids skew, and partial aggregation removes duplicates
    on the map side.
    """
    projected = hits.select("hit_id", *columns)
    return projected.distinct() if may_have_duplicates(hits) else projected
