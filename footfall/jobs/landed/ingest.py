"""Ingest files delivered by external services into the source tables for the load jobs."""

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.selection import Selection
from footfall.operators.shaping import union_by_name
from footfall.plans.mirror import Mirror, MirrorOutput
from footfall.plans.run import AD_HOC_RUN, Run
from footfall.plans.target import failures_logged
from footfall.session import staged, temporary_stages
from footfall.sinks.audit import AuditRecord, Mode, Status
from footfall.sinks.layouts import (
    partition_by_day,
    partition_by_month,
    partition_by_value,
)
from footfall.sinks.table import Table
from footfall.sources.attribution_feed import APP_DAY_SCHEMA
from footfall.sources.attribution_files import (
    INVALID_RECORD_SCHEMA,
    TYPED_RECORD_SCHEMA,
    list_feed_files,
    parse_partition_columns,
    read_records,
)
from footfall.sources.email_feed import listed_entries
from footfall.sources.report_pages import extract_first_report_rows
from footfall.sources.response_files import list_responses, read_responses
from footfall.sources.schemas import SCHEMAS
from footfall.sources.tables import DataDir, Inputs

APP_PARTITIONING = partition_by_value("app") | partition_by_value("sandbox")

_QUARANTINE = "quarantine"
_REPORT_PAGE_SCHEMA = f"{SCHEMAS['report_pages']}, file string"
_EMAIL_RESPONSE_SCHEMA = f"{SCHEMAS['email_responses']}, fetched_on date, file string"
_QUARANTINED_RESPONSE_SCHEMA = """
    file string, feed string, file_id bigint, kind string, view_name string, report_date date,
    page_no int, campaign_id string, fetched_at timestamp_ntz, defect string
"""


def attribution_mirror(spark: SparkSession, run: Run) -> Mirror:
    """Return the mirror of the attribution files, with `lines` and `quarantine` outputs."""
    records_table = Table(
        spark,
        run.path(spark, "attribution_records"),
        APP_PARTITIONING | partition_by_month(),
        ("date",),
    )
    quarantine_table = Table(
        spark, run.path(spark, "attribution_file_quarantine"), APP_PARTITIONING
    )
    outputs = {
        "lines": MirrorOutput(records_table, TYPED_RECORD_SCHEMA, APP_DAY_SCHEMA),
        _QUARANTINE: MirrorOutput(
            quarantine_table, INVALID_RECORD_SCHEMA, "app string, sandbox boolean"
        ),
    }
    return Mirror(run.file_index(spark, "attribution_files"), outputs)


def load_attribution_files(
    spark: SparkSession,
    landing: str,
    run: Run = AD_HOC_RUN,
    app: str | None = None,
    sandbox: bool | None = None,
    withdrawals: bool = False,
    retry: bool = False,
) -> DataFrame:
    """Ingest new and modified attribution CSV files as typed rows.

    Invalid records, and files that cannot be mapped to the schema, go to
    `attribution_file_quarantine`. With `retry`, quarantined files are reprocessed. With
    `withdrawals`, rows from files removed from the landing directory are deleted. Returns the
    `attribution_records` table.
    """
    run = run.located(spark)
    mirror = attribution_mirror(spark, run)
    is_withdrawn = F.lit(withdrawals)
    for column, value in (("app", app), ("sandbox", sandbox)):
        if value is not None:
            is_withdrawn &= parse_partition_columns()[column] == value

    def parse_files(files_df: DataFrame) -> dict[str, DataFrame]:
        records = staged(read_records(files_df), "records")
        is_valid = F.isnull("defect")
        return {
            "lines": records.filter(is_valid),
            _QUARANTINE: records.filter(~is_valid),
        }

    with failures_logged(run.audit(spark), "attribution_files", Mode.INSERT):
        listing = list_feed_files(spark, landing, app, sandbox)
        row_counts = mirror.absorb(
            listing, parse_files, is_withdrawn, _is_quarantined() & retry
        )
        _write_audit_records(spark, run, "attribution_files", row_counts)
    return mirror.outputs["lines"].read()


def response_mirror(spark: SparkSession, run: Run) -> Mirror:
    """Return the mirror with the `report_pages`, `email_responses` and `quarantine` outputs."""
    pages_table = Table(
        spark, run.path(spark, "report_pages"), partition_by_day("report_date")
    )
    email_table = Table(
        spark, run.path(spark, "email_responses"), partition_by_month("fetched_on")
    )
    quarantine_table = Table(
        spark, run.path(spark, "response_quarantine"), partition_by_value("feed")
    )
    outputs = {
        "report_pages": MirrorOutput(
            pages_table, _REPORT_PAGE_SCHEMA, "report_date date"
        ),
        "email_responses": MirrorOutput(
            email_table, _EMAIL_RESPONSE_SCHEMA, "fetched_on date"
        ),
        _QUARANTINE: MirrorOutput(
            quarantine_table, _QUARANTINED_RESPONSE_SCHEMA, "feed string"
        ),
    }
    return Mirror(run.file_index(spark, "response_files"), outputs)


def load_response_files(
    spark: SparkSession,
    landing: str,
    run: Run = AD_HOC_RUN,
    withdrawals: bool = False,
    retry: bool = False,
) -> DataFrame:
    """Ingest new and modified JSON files into the `report_pages` and `email_responses` tables.

    A file that is not a single JSON object goes to `response_quarantine` with the reason. It is
    also stored with a null body, so that its fetch counts as incomplete. With `retry`, quarantined
    files are reprocessed. With `withdrawals`, rows from files removed from the landing directory
    are deleted. Returns the `response_inventory`.
    """
    run = run.located(spark)

    def parse_files(files_df: DataFrame) -> dict[str, DataFrame]:
        fetched_on = F.to_date("fetched_at")
        responses = read_responses(files_df, landing).withColumn(
            "fetched_on", fetched_on
        )
        pages, emails = (
            responses.filter(F.col("feed") == feed) for feed in ("report", "email")
        )
        return {
            "report_pages": pages.withColumnsRenamed(
                {"file_id": "page_id", "kind": "report_name"}
            ),
            "email_responses": emails.withColumnRenamed("file_id", "response_id"),
            _QUARANTINE: responses.filter("defect IS NOT NULL").fillna(
                "unknown", "feed"
            ),
        }

    with failures_logged(
        run.audit(spark), "response_files", Mode.INSERT
    ), temporary_stages(spark):
        mirror, listing = response_mirror(spark, run), list_responses(spark, landing)
        # A manifest may still list deleted files. Treat a loaded file that is now missing as removed.
        loaded_files = mirror.files().filter(~_is_quarantined()).select("file")
        listing = Selection(loaded_files, condition="length IS NULL").removed_from(
            listing
        )
        should_retry = _is_quarantined() & retry
        row_counts = mirror.absorb(
            listing, parse_files, withdrawals, should_retry, batched=False
        )
        _write_audit_records(spark, run, "response_files", row_counts)
    return response_inventory(spark, run)


def response_inventory(spark: SparkSession, run: Run) -> DataFrame:
    """Return each response file's metadata and `status`, plus `body` and `records` if loaded."""
    pages, emails, quarantined = (
        output.read() for output in response_mirror(spark, run).outputs.values()
    )

    def select_loaded(responses: DataFrame, feed: str, records: Column) -> DataFrame:
        record_count = F.coalesce(F.array_size(records), F.lit(0)).cast("bigint")
        inventory_columns = {
            "feed": F.lit(feed),
            "status": F.lit("loaded"),
            "records": record_count,
        }
        return responses.filter("body IS NOT NULL").withColumns(inventory_columns)

    pages = pages.withColumnsRenamed({"page_id": "file_id", "report_name": "kind"})
    parts = [
        quarantined.withColumn("status", F.lit("quarantined")),
        select_loaded(pages, "report", extract_first_report_rows()),
        select_loaded(
            emails.withColumnRenamed("response_id", "file_id"),
            "email",
            listed_entries(),
        ),
    ]
    metadata_columns = quarantined.drop("file", "defect").columns
    return union_by_name(parts).select(*metadata_columns, "status", "body", "records")


def with_stored_responses(spark: SparkSession, data_dir: DataDir, run: Run) -> Inputs:
    """Override the `report_pages` and `email_responses` inputs with the warehouse tables."""
    inputs = Inputs.of(data_dir)
    outputs = response_mirror(spark, run).outputs
    for name in ("report_pages", "email_responses"):
        table = outputs[name].table
        inputs = inputs.with_table(
            name, table.path if table.exists() else outputs[name].read()
        )
    return inputs


def _is_quarantined() -> Column:
    return F.array_size(_QUARANTINE) > 0


def _write_audit_records(
    spark: SparkSession, run: Run, job: str, row_counts: Counter[str]
) -> None:
    run.audit(spark).append(
        AuditRecord(
            job,
            Status.ACK,
            Mode.INSERT,
            "all rows stored",
            output,
            None,
            row_count,
            row_count,
        )
        for output, row_count in row_counts.items()
    )
