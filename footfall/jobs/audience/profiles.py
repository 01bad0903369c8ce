"""First-seen visitor profiles, used to identify new users without scanning the full history."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.dates import DateRange
from footfall.operators.hits import (
    IS_PAGEVIEW,
    VISITOR_KEY,
    deduplicate_hits,
    may_have_duplicates,
)
from footfall.operators.joins import join_skewed, anti_join_stored
from footfall.operators.selection import Selection
from footfall.operators.sessions import VISITOR_DAY_KEY, FirstHit, first_pageviews
from footfall.operators.shaping import union_by_name
from footfall.plans.arrivals import FileLedger
from footfall.plans.run import AD_HOC_RUN, Run, hits_before_cutoff
from footfall.session import bounded_tasks, staged, temporary_stages
from footfall.sinks.audit import Mode
from footfall.sinks.keyed import KeyedTable
from footfall.sinks.layouts import partition_by_month
from footfall.sinks.table import Table
from footfall.sources.hits import read_hits
from footfall.sources.tables import DataDir

_JOB_NAME = "visitor_profiles"
_FIRST_VIEW = FirstHit(
    "first_view", IS_PAGEVIEW, {"date": "date", "page_path": "page_path"}
)
_PROFILE_SCHEMA = """
    user_id bigint, view_name string, first_ts timestamp_ntz, last_ts timestamp_ntz,
    first_view struct<ts timestamp_ntz, hit_id bigint, date date, page_path string>,
    daily_hits map<date, bigint>
"""


def profile_table(spark: SparkSession, run: Run) -> KeyedTable:
    """Return the warehouse table that stores visitor profiles."""
    return KeyedTable(
        spark, run.path(spark, _JOB_NAME), VISITOR_KEY, spread_by=("user_id",)
    )


def upsert_profiles(table: KeyedTable, hits: DataFrame) -> int:
    """Upsert a batch of hits into the profiles and return the number of profiles affected.

    Batches may arrive out of order, overlap or repeat. Merged hits are appended to a log, and the
    visitor-days affected by a batch are recounted from that log. Every profile field is therefore
    merged as a minimum or a maximum, which makes the upsert idempotent.
    """
    hit_log = _hit_log_table(table)
    hit_log.prepare()
    with temporary_stages(table.spark), bounded_tasks(table.spark):
        batch = new_hits = hits.select("hit_id", *_hit_log_columns())
        affected_keys = staged(
            batch.select(*VISITOR_DAY_KEY).distinct(), "visitor_days"
        )
        date_filter = hit_log.on_days_of(affected_keys)
        if hit_log.exists():
            new_hits = anti_join_stored(
                batch, hit_log.read(batch.schema, date_filter), ["hit_id"]
            )
        hit_log.append(new_hits, distinct=may_have_duplicates(hits))
        return table.merge(
            _aggregate_profiles(hit_log.read(batch.schema, date_filter), affected_keys),
            _merge_profiles,
        )


def replace_days(table: KeyedTable, hits: DataFrame, days: DateRange) -> int:
    """Replace the logged hits for `days` with `hits` and return the number of profiles rebuilt."""
    hit_log = _hit_log_table(table)
    batch = staged(deduplicate_hits(hits, *_hit_log_columns()), "hits")
    active_profiles = _read_stored_profiles(table).filter(
        F.exists(F.map_keys("daily_hits"), lambda day: days.holds(day))
    )
    visitors = staged(
        active_profiles.select(*VISITOR_KEY)
        .union(batch.select(*VISITOR_KEY))
        .distinct(),
        "visitors",
    )
    hit_log.replace_where(batch, days.holds())
    return table.replace(
        _aggregate_profiles(hit_log.lookup(Selection(visitors), batch.schema)), visitors
    )


def erase_profiles(table: KeyedTable, erasures: DataFrame) -> Iterator[tuple[str, int]]:
    """Delete the hits of each `user_id` before its `cutoff` and rebuild its profiles.

    Yields each table's path and the number of rows deleted from it.
    """
    hit_log = _hit_log_table(table)
    visitors = Selection(erasures.select("user_id"))
    if hit_log.definition():
        yield hit_log.path, hit_log.erase(hits_before_cutoff(erasures))
        yield table.path, table.erase(visitors)
        table.replace(_aggregate_profiles(hit_log.lookup(visitors, hit_log.schema())))


def find_superseded_first_views(table: KeyedTable, hits: DataFrame) -> DataFrame:
    """Return the `date` of each stored first page view preceded by one in the unmerged `hits`."""
    candidates = staged(
        hits.filter(IS_PAGEVIEW).groupBy(*VISITOR_KEY).agg(_FIRST_VIEW.earliest()),
        "views",
    )
    superseded = Selection(candidates, VISITOR_KEY, "wanted.first_view < first_view")
    return table.lookup(superseded, StructType.fromDDL(_PROFILE_SCHEMA)).select(
        "first_view.date"
    )


def _hit_log_table(table: KeyedTable) -> Table:
    return Table(
        table.spark, f"{table.path}_hits", partition_by_month(), ("date", *VISITOR_KEY)
    )


def _hit_log_columns() -> list[Column | str]:
    page_path = F.expr(f"if({IS_PAGEVIEW}, page_path, NULL) AS page_path")
    return [*VISITOR_DAY_KEY, "ts", "hit_type", page_path]


def _aggregate_profiles(
    logged_hits: DataFrame, visitor_days: DataFrame | None = None
) -> DataFrame:
    daily_stats = logged_hits.groupBy(*VISITOR_DAY_KEY).agg(
        F.count("*").alias("hits"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        _FIRST_VIEW.earliest(),
    )
    if visitor_days is not None:
        # Spark pushes this join below the aggregation only when it can be a broadcast join.
        daily_stats = daily_stats.join(visitor_days, list(VISITOR_DAY_KEY), "left_semi")
    return daily_stats.groupBy(*VISITOR_KEY).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.min("first_view").alias("first_view"),
        F.expr("map_from_entries(collect_list(struct(date, hits))) AS daily_hits"),
    )


def _merge_profiles(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    existing = stored.selectExpr(*VISITOR_KEY, "struct(*) AS known")
    return arrived.join(existing, list(VISITOR_KEY), "left").selectExpr(
        *VISITOR_KEY,
        "least(first_ts, known.first_ts) AS first_ts",
        "greatest(last_ts, known.last_ts) AS last_ts",
        "least(first_view, known.first_view) AS first_view",
        """
        map_zip_with(daily_hits, nvl(known.daily_hits, daily_hits), (day, a, b) -> greatest(a, b))
        AS daily_hits
        """,
    )


def _read_stored_profiles(table: KeyedTable) -> DataFrame:
    return table.read(StructType.fromDDL(_PROFILE_SCHEMA))


def read_profiles(table: KeyedTable) -> DataFrame:
    """Return one row per visitor with first and last seen times, hit count and first page view."""
    return _read_stored_profiles(table).selectExpr(
        "view_name",
        "user_id",
        "first_ts",
        "last_ts",
        "aggregate(map_values(daily_hits), 0L, (total, hits) -> total + hits) AS hits",
        "first_view.hit_id AS first_pageview_id",
        "first_view.date AS first_date",
        "first_view.page_path AS first_page_path",
    )


def _profile_ledger(spark: SparkSession, run: Run) -> FileLedger:
    return run.ledger(spark, _JOB_NAME, "hits")


def visitor_profiles(
    spark: SparkSession, data_dir: DataDir, run: Run = AD_HOC_RUN
) -> DataFrame:
    """Upsert all hit files that arrived since the last run into the visitor profiles.

    A reload replaces the hits in its date range instead. Erased hits are always excluded.
    """
    run = run.located(spark)
    table = profile_table(spark, run)
    data_dir = run.screened(spark, data_dir)
    table.prepare()
    if days := run.mending.reload:
        rebuilt_count = replace_days(table, read_hits(spark, data_dir, days), days)
        run.audit(spark).succeeded(_JOB_NAME, Mode.RELOAD, rebuilt_count)
    else:
        for new_files in _profile_ledger(spark, run).arrivals(data_dir):
            upserted_count = upsert_profiles(table, read_hits(spark, new_files))
            run.audit(spark).succeeded(_JOB_NAME, Mode.UPDATE, upserted_count)
    return read_profiles(table)


def read_first_pageviews(
    spark: SparkSession, data_dir: DataDir, run: Run, days: DateRange
) -> DataFrame:
    """Return `first_pageviews` for all visitors whose first page view falls within `days`.

    The result may also include other visitors. If the profile table exists, it is read in place of
    the files already merged into it.
    """
    table = profile_table(spark, run)
    if not table.exists():
        return first_pageviews(read_hits(spark, data_dir, days.with_history()))
    candidate_dfs = [
        _read_stored_profiles(table)
        .filter("first_view IS NOT NULL")
        .selectExpr(
            *VISITOR_KEY, "first_view.ts", "first_view.hit_id", "'pageview' AS hit_type"
        )
    ]
    if pending_files := _profile_ledger(spark, run).unabsorbed(data_dir):
        candidate_dfs.append(
            read_hits(spark, pending_files, days.with_history()).select(
                candidate_dfs[0].columns
            )
        )
    visitors = read_hits(spark, data_dir, days).select(*VISITOR_KEY).distinct()
    return first_pageviews(
        join_skewed(union_by_name(candidate_dfs), visitors, VISITOR_KEY, "left_semi")
    )
