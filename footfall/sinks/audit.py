"""Append-only audit log for all loads."""

import datetime as dt
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.session import create_small_df
from footfall.sinks import files

_SCHEMA = """
    job string, series string, batch_date date, status string, mode string, source_rows bigint,
    stored_rows bigint, message string, logged_at timestamp_ntz, application_id string
"""


class Status(StrEnum):
    """Whether a step succeeded."""

    ACK = "Ack"
    NACK = "Nack"


class Mode(StrEnum):
    """The type of operation a step performed."""

    INSERT = "Insert"
    LATE_INSERT = "Late Insert"
    REPLACE = "Replace"
    UPDATE = "Update"
    SYNC = "Sync"
    REPAIR = "Repair"
    RELOAD = "Reload"
    BACKFILL = "Backfill"
    CORRECTION = "Correction"
    STREAM = "Stream"
    ERASURE = "Erasure"
    MISSED_DAYS = "Missed Days"
    CONSISTENCY = "Consistency Check"
    DISPATCH = "Application Run Mode"


@dataclass(frozen=True)
class AuditRecord:
    """Audit entry for one job step. `series` is the app or view, if those are loaded separately."""

    job: str
    status: Status
    mode: Mode
    message: str
    series: str | None = None
    batch_date: dt.date | None = None
    source_rows: int = 0
    stored_rows: int = 0


@dataclass(frozen=True)
class AuditLog:
    """Parquet audit log. Each `append` writes its own directory, so concurrent jobs can share it."""

    spark: SparkSession
    path: str

    def append(self, records: Iterable[AuditRecord]) -> None:
        """Append records, adding the current UTC timestamp and the Spark application ID."""
        now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
        metadata = {
            "logged_at": now.isoformat(),
            "application_id": self.spark.sparkContext.applicationId,
        }
        entries = [asdict(record) | metadata for record in records]
        if entries:
            output_path = f"{self.path}/{now:%Y-%m-%d}/{uuid.uuid4().hex}"
            create_small_df(self.spark, entries, _SCHEMA).write.parquet(output_path)

    def succeeded(self, job: str, mode: Mode, row_count: int) -> None:
        """Log a successful step that wrote `row_count` rows and has no batch date."""
        counts = {"source_rows": row_count, "stored_rows": row_count}
        self.append([AuditRecord(job, Status.ACK, mode, "all rows stored", **counts)])

    def removed(self, job: str, table: str, row_count: int) -> None:
        """Log the erasure of `row_count` rows from `table`, using the table name as the series."""
        message = f"{row_count} rows removed"
        self.append(
            [
                AuditRecord(
                    job, Status.ACK, Mode.ERASURE, message, table, source_rows=row_count
                )
            ]
        )

    def read(self) -> DataFrame:
        """Read all audit records."""
        if not files.exists(self.spark, self.path):
            return create_small_df(self.spark, [], _SCHEMA)
        return self.spark.read.schema(_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def batches(self) -> DataFrame:
        """Return one row per step and batch date, with row counts summed across series."""
        return (
            self.read()
            .groupBy("job", "batch_date", "status", "mode", "logged_at")
            .agg(
                F.sum("source_rows").alias("source_rows"),
                F.sum("stored_rows").alias("stored_rows"),
                F.min("message").alias("message"),
            )
            .select(
                "job",
                "batch_date",
                "status",
                "mode",
                "source_rows",
                "stored_rows",
                "message",
                "logged_at",
            )
        )
