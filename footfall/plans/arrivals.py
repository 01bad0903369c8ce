"""Input file tracking for incremental loads: read only unprocessed files and retract removed ones.

Arrival time is not a reliable watermark, because files land late, out of order and with identical
timestamps. Each load therefore keeps a ledger of files, keyed by path, size and modification time.
A file is marked processed (``absorbed``) only after the load has written its output. Delivery is
at-least-once: a file is redelivered after a failure, and loads must tolerate that. New files are
delivered in bounded batches, each committed separately.

A date-aware ledger also records which dates a file contributes to, before delivering it. If the
file is later replaced or deleted, those are the dates that may contain stale rows.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.session import staged
from footfall.sinks import files
from footfall.sources import landing
from footfall.sources.tables import DataDir, Inputs, read_table

_FILE_KEY = ["path", "length", "changed_at"]
_LEDGER_SCHEMA = "path string, length bigint, changed_at bigint, days array<date>, entry int, state string"
_OFFERED = "offered"
_ABSORBED = "absorbed"
_RETRACTED = "retracted"


@dataclass(frozen=True)
class FileLedger:
    """A ledger, stored under `path`, of the files of the input `table` that a load has processed.

    The ledger is date-aware if `day` is set to a Column or SQL expression for an input row's date.
    """

    spark: SparkSession
    path: str
    table: str
    day: str | Column | None = None

    def unabsorbed(self, data_dir: DataDir) -> Inputs | None:
        """Return inputs covering at least the table's unprocessed files, or None if there are none.

        If there are too many files to list explicitly, processed files are not filtered out.
        """
        inputs = Inputs.of(data_dir)
        if self._has_no_files(inputs):
            return inputs
        return self._at_least(inputs, self._new(inputs))

    def feeding(self, data_dir: DataDir, days: list[date]) -> Inputs | None:
        """Return inputs covering all files that may contribute to `days`, or None if none can."""
        inputs = Inputs.of(data_dir)
        is_disjoint = ~F.arrays_overlap("days", F.lit(days))
        listing = self._listing(inputs).join(
            self._files().filter(is_disjoint), _FILE_KEY, "left_anti"
        )
        return self._at_least(inputs, listing)

    def arrivals(self, data_dir: DataDir) -> Iterator[Inputs]:
        """Yield inputs for each batch of new files, marking it processed when iteration resumes.

        A table supplied as a DataFrame has no files to track and is yielded in full every time.
        """
        inputs = Inputs.of(data_dir)
        if self._has_no_files(inputs):
            yield inputs
            return
        for file_batch in filter(
            len, landing.iter_file_batches(self._new(inputs), "path")
        ):
            batch_inputs = self._narrowed(inputs, file_batch["path"].to_pylist())
            batch_df = self.spark.createDataFrame(file_batch)
            if self.day is not None:
                self._enter(
                    batch_df.join(self._days_fed(batch_inputs), "path"), _OFFERED
                )
            yield batch_inputs
            self._enter(batch_df.coalesce(1), _ABSORBED)

    def departures(self, data_dir: DataDir) -> Iterator[list[date]]:
        """Yield the dates affected by replaced or deleted files, if any, as a single list.

        The files are marked retracted when iteration resumes, so a file that reappears unchanged
        is treated as new.
        """
        inputs = Inputs.of(data_dir)
        if self._has_no_files(inputs):
            raise ValueError(
                f"{self.table} has no files to compare; reload its days instead"
            )
        if not files.exists(self.spark, self.path):
            return
        active_files = (
            self._files().filter(F.col("state") != _RETRACTED).filter("size(days) > 0")
        )
        removed = staged(
            active_files.join(self._listing(inputs), _FILE_KEY, "left_anti"), "departed"
        )
        if days := [
            day for (day,) in removed.select(F.explode("days")).distinct().collect()
        ]:
            yield sorted(days)
            self._enter(removed.select(_FILE_KEY), _RETRACTED)

    def entries(self) -> int:
        """Return the number of ledger entries. Each entry covers one batch of files."""
        ledger_exists = files.exists(self.spark, self.path)
        return len(files.list_directory(self.spark, self.path)) if ledger_exists else 0

    def days_since(self, offset: int) -> set[date]:
        """Return the dates of all files added or removed since the ledger had `offset` entries."""
        if offset >= self.entries():
            return set()
        changed_files = self._files().filter(F.col("entry") >= offset)
        return {
            day
            for (day,) in changed_files.select(F.explode("days")).distinct().collect()
        }

    def _at_least(self, inputs: Inputs, listing: DataFrame) -> Inputs | None:
        paths = [path for path, *_ in listing.take(landing.FILES_AT_ONCE + 1)]
        if len(paths) > landing.FILES_AT_ONCE:
            return inputs
        return self._narrowed(inputs, paths) if paths else None

    def _has_no_files(self, inputs: Inputs) -> bool:
        return isinstance(inputs.location(self.table), DataFrame)

    def _listing(self, inputs: Inputs) -> DataFrame:
        return landing.list_files(self.spark, inputs.location(self.table)).toDF(
            *_FILE_KEY
        )

    def _new(self, inputs: Inputs) -> DataFrame:
        listing = self._listing(inputs)
        if not files.exists(self.spark, self.path):
            return listing
        return listing.join(
            self._files().filter(F.col("state") == _ABSORBED), _FILE_KEY, "left_anti"
        )

    def _narrowed(self, inputs: Inputs, paths: list[str]) -> Inputs:
        location = inputs.location(self.table)
        if paths == [files.qualify_path(self.spark, location)]:
            return inputs
        df = landing.read_files(self.spark, paths, "parquet", basePath=location)
        return inputs.with_table(self.table, df)

    def _days_fed(self, batch_inputs: Inputs) -> DataFrame:
        df = read_table(self.spark, batch_inputs, self.table)
        day = F.expr(self.day) if isinstance(self.day, str) else self.day
        file_days = df.select("_metadata.file_path", day).toDF("path", "day").distinct()
        days_by_file = file_days.groupBy("path").agg(
            F.collect_list("day").alias("days")
        )
        return days_by_file.withColumn("path", landing.percent_decode(F.col("path")))

    def _files(self) -> DataFrame:
        """Return every file ever recorded, with its `days` and its latest `state` and `entry`."""
        entries = self.spark.read.schema(_LEDGER_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )
        # Ledgers written before version 0.4 list only processed files, with only the key columns.
        state = F.coalesce(F.max_by("state", "entry"), F.lit(_ABSORBED))
        max_aggs = (F.max(name).alias(name) for name in ("days", "entry"))
        return entries.groupBy(_FILE_KEY).agg(state.alias("state"), *max_aggs)

    def _enter(self, batch_df: DataFrame, state: str) -> None:
        entries = batch_df.withColumns(
            {"entry": F.lit(self.entries()), "state": F.lit(state)}
        )
        entries.write.parquet(f"{self.path}/{uuid.uuid4().hex}")
