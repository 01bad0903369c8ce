"""Process visitor erasure requests and prevent later loads from restoring the erased history."""

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import wall_clock
from footfall.jobs.audience.presence import DIGESTS
from footfall.jobs.audience.profiles import erase_profiles, profile_table
from footfall.jobs.traffic.ingest import hit_table
from footfall.operators.selection import Selection
from footfall.plans.run import Run, hits_before_cutoff
from footfall.plans.target import failures_logged
from footfall.session import staged, temporary_stages
from footfall.sinks.audit import Mode
from footfall.streaming.audience import DailyAudience, Sessions, TrailingUsers
from footfall.streaming.merchandising import BannerPurchases

_JOB_NAME = "erase_visitors"


def erase_visitors(
    spark: SparkSession, run: Run, requests_df: DataFrame, cutoff: dt.datetime
) -> dict[str, int]:
    """Erase activity before `cutoff` (UTC) for each `user_id` in `requests_df`, across all views.

    The ids are first written to the erasure log, which excludes those hits from all future loads.
    Their rows are then deleted from every table that identifies visitors; daily aggregates are
    kept. Later hits start a new history. Null, unknown and duplicate ids are harmless, and any
    previously interrupted erasure is also completed.
    Return the number of rows deleted per table, which is also written to the audit log.
    """
    erasure_log = run.erasures(spark)
    audit_log = run.audit(spark)
    deleted_counts = {}
    if cutoff.tzinfo:
        cutoff = cutoff.astimezone(dt.UTC).replace(tzinfo=None)
    with failures_logged(audit_log, _JOB_NAME, Mode.ERASURE), temporary_stages(spark):
        user_ids_df = (
            requests_df.select(F.col("user_id").cast("bigint")).dropna().distinct()
        )
        entries_df = user_ids_df.withColumns(
            {"cutoff": wall_clock(cutoff), "is_done": F.lit(False)}
        )
        erasure_log.merge(entries_df, _filter_new_requests)
        pending_df = staged(
            erasure_log.read(entries_df.schema).filter("NOT is_done"), "erasures"
        )
        if pending_df.isEmpty():
            return deleted_counts
        for path, deleted_count in _erase_from_all_tables(spark, run, pending_df):
            table_name = path.removeprefix(run.path(spark, ""))
            deleted_counts[table_name] = deleted_count
            audit_log.removed(_JOB_NAME, table_name, deleted_count)
        erasure_log.replace(pending_df.withColumn("is_done", F.lit(True)))
    return deleted_counts


def _filter_new_requests(stored: DataFrame, requested: DataFrame) -> DataFrame:
    return Selection(stored, ("user_id",), "cutoff <= wanted.cutoff").removed_from(
        requested
    )


def _erase_from_all_tables(
    spark: SparkSession, run: Run, pending_df: DataFrame
) -> Iterator[tuple[str, int]]:
    """Apply pending erasures to each existing table, yielding its path and deleted row count."""
    hits_table = hit_table(spark, run)
    if hits_table.definition():
        yield hits_table.path, hits_table.erase(hits_before_cutoff(pending_df))
    yield from erase_profiles(profile_table(spark, run), pending_df)
    for digest in DIGESTS:
        yield from digest.erase(spark, run, pending_df, hits_table)
    for job_class in (DailyAudience, Sessions, TrailingUsers, BannerPurchases):
        yield from job_class(spark, run).erase(pending_df)
