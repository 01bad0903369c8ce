"""Ingestion of raw hits into the read-optimized hit table used by downstream jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import ALL_DAYS, DateRange, is_one_of, local_day
from footfall.operators.hits import VISITOR_KEY, assign_local_day
from footfall.operators.joins import anti_join_stored
from footfall.plans.arrivals import FileLedger
from footfall.plans.run import AD_HOC_RUN, Run
from footfall.session import temporary_stages
from footfall.sinks.audit import Mode
from footfall.sinks.layouts import partition_by_day
from footfall.sinks.table import Table
from footfall.sources.tables import DataDir, read_table


def hit_table(spark: SparkSession, run: Run) -> Table:
    """Return the warehouse's hit table.

    Each daily partition is clustered by visitor and timestamp, so partial aggregation by visitor
    reduces the data during the scan.
    """
    table = Table(
        spark,
        run.path(spark, "hits"),
        partition_by_day(),
        (*VISITOR_KEY, "ts"),
        clustered=True,
    )
    return run.daily_table(table)


def hit_ledger(spark: SparkSession, run: Run) -> FileLedger:
    """Return the ledger of ingested hit files and the dates each one contributed to."""
    return run.ledger(spark, "ingest_hits", "hits", local_day("ts"))


def _add_date_columns(raw_hits: DataFrame) -> DataFrame:
    days_late = F.datediff(local_day("received_at"), "date")
    return assign_local_day(raw_hits).withColumn("days_late", days_late)


def find_new_hits(table: Table, raw_hits: DataFrame) -> DataFrame:
    """Return hits missing from their date partition, in the table schema but not deduplicated."""
    hits = _add_date_columns(raw_hits)
    if table.exists():
        existing_hits = table.read(hits.schema, table.in_folders_of(hits))
        hits = anti_join_stored(hits, existing_hits, ["hit_id", "date"])
    return hits


def store_new_hits(table: Table, raw_hits: DataFrame) -> int:
    """Append hits that are not yet in the table, however late, and return the number added.

    Existing files are never rewritten, and only hit ids in the affected partitions are read. The
    load is idempotent: after a failure at any point, rerunning the same input completes it.
    """
    hits = _add_date_columns(raw_hits)
    partition_filter = F.lit(True)
    count_before = 0
    if table.exists():
        partition_filter = table.in_folders_of(hits)
        count_before = table.read(hits.schema, partition_filter).count()
    with temporary_stages(table.spark):
        table.append(find_new_hits(table, raw_hits), distinct=True)
    return table.read(hits.schema, partition_filter).count() - count_before


def ingest_hits(
    spark: SparkSession,
    data_dir: DataDir,
    run: Run = AD_HOC_RUN,
    days: DateRange = ALL_DAYS,
) -> DataFrame:
    """Deduplicate and store hits from new input files, partitioned by local event date.

    If `days` is given, ingest the hits received on those days from any file instead. A reload
    overwrites its dates with the hits currently in the input. Erased hits are never stored.
    """
    run = run.located(spark)
    data_dir = run.screened(spark, data_dir)
    audit = run.audit(spark)
    table = hit_table(spark, run)
    raw_hits = read_table(spark, data_dir, "hits")
    table.prepare()

    def append_hits(hits: DataFrame) -> None:
        audit.succeeded("ingest_hits", Mode.INSERT, store_new_hits(table, hits))

    if reload_range := run.mending.reload:
        hits = _add_date_columns(
            raw_hits.filter(reload_range.holds_instant("ts"))
        ).distinct()
        table.replace_where(hits, reload_range.holds())
        stored_hits = table.read(hits.schema, reload_range.holds())
        audit.succeeded("ingest_hits", Mode.RELOAD, stored_hits.count())
    elif days != ALL_DAYS:
        append_hits(raw_hits.filter(days.holds_instant("received_at")))
    else:
        for new_files in hit_ledger(spark, run).arrivals(data_dir):
            append_hits(read_table(spark, new_files, "hits"))
    return table.read(_add_date_columns(raw_hits).schema).select(
        "hit_id",
        "date",
        "ts",
        "view_name",
        "user_id",
        "hit_type",
        "page_path",
        "revenue",
        "days_late",
    )


def withdraw_hits(spark: SparkSession, data_dir: DataDir, run: Run) -> None:
    """Remove the hits of ingested files that have since been replaced or deleted.

    The affected partitions are rebuilt from only the current files that contribute to them.
    """
    table = hit_table(spark, run)
    ledger = hit_ledger(spark, run)
    inputs = run.screened(spark, data_dir)
    for days in ledger.departures(inputs):
        source_files = ledger.feeding(inputs, days)
        date_filter = is_one_of("date", days)
        raw_hits = read_table(spark, source_files or inputs, "hits").filter(
            F.lit(bool(source_files))
        )
        hits = _add_date_columns(
            raw_hits.filter(DateRange(min(days), max(days)).holds_instant("ts"))
        )
        table.replace_days(hits, days)
        stored_hits = table.read(hits.schema, date_filter)
        run.audit(spark).succeeded("ingest_hits", Mode.CORRECTION, stored_hits.count())
