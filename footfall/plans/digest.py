"""Small daily summary tables that let multiple loads share a single scan of the hits."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.functions.dates import DateRange
from footfall.operators.hits import VISITOR_KEY
from footfall.operators.joins import join_null_safe
from footfall.operators.shaping import union_by_name
from footfall.plans.run import Run, days_through_cutoff
from footfall.session import staged
from footfall.sinks.audit import Mode
from footfall.sinks.layouts import partition_by_day
from footfall.sinks.table import Table
from footfall.sources.hits import read_hits
from footfall.sources.tables import DataDir


@dataclass(frozen=True)
class HitSummaryTable:
    """A summary table to which each run appends the output of `summarize` for new hit files.

    Files can arrive late, overlap or be redelivered, so readers must tolerate hits that were
    summarized twice. With `distinct`, rows already in the table are skipped, at the cost of reading
    the stored data for the affected days.
    """

    name: str
    schema: str
    summarize: Callable[[DataFrame], DataFrame]
    distinct: bool = False

    def load(self, spark: SparkSession, data_dir: DataDir, run: Run) -> DataFrame:
        """Ingest new files, or overwrite the requested days on a reload, and return the table."""
        run = run.located(spark)
        table = self._table(spark, run)
        audit = run.audit(spark)
        data_dir = run.screened(spark, data_dir)
        table.prepare()
        if days := run.mending.reload:
            summary_df = staged(
                self.summarize(read_hits(spark, data_dir, days)), self.name
            )
            table.replace_where(summary_df, days.holds())
            audit.succeeded(self.name, Mode.RELOAD, summary_df.count())
        else:
            for batch_inputs in run.ledger(spark, self.name, "hits").arrivals(data_dir):
                row_count = self._append(
                    table, self.summarize(read_hits(spark, batch_inputs))
                )
                audit.succeeded(self.name, Mode.INSERT, row_count)
        return table.read(StructType.fromDDL(self.schema))

    def erase(
        self, spark: SparkSession, run: Run, erasures: DataFrame, hits_table: Table
    ) -> Iterator[tuple[str, int]]:
        """Delete the rows of each `user_id` up to and including the date of its `cutoff`.

        Yields the table path and the number of deleted rows. The remaining hits on the cutoff date
        are then summarized again from `hits_table`, if it exists.
        """
        table = self._table(spark, run)
        erased_days = days_through_cutoff(erasures)
        if table.definition():
            yield table.path, table.erase(erased_days)
            if hits_table.exists():
                self._append(table, self.summarize(hits_table.lookup(erased_days)))

    def is_kept(self, spark: SparkSession, run: Run) -> bool:
        """Return whether this table exists in the run's warehouse."""
        return run.warehouse is not None and self._table(spark, run).exists()

    def known(
        self, spark: SparkSession, data_dir: DataDir, run: Run, *date_ranges: DateRange
    ) -> DataFrame:
        """Return the stored rows for `date_ranges`, unioned with summaries of unprocessed files."""
        dfs, unprocessed = [], data_dir
        if self.is_kept(spark, run):
            stored = self._table(spark, run).read(StructType.fromDDL(self.schema))
            dfs += [stored.filter(days.holds()) for days in date_ranges]
            unprocessed = run.ledger(spark, self.name, "hits").unabsorbed(data_dir)
        if unprocessed is not None:
            dfs += [
                self.summarize(read_hits(spark, unprocessed, days))
                for days in date_ranges
            ]
        return union_by_name(dfs)

    def _table(self, spark: SparkSession, run: Run) -> Table:
        return run.daily_table(
            Table(spark, run.path(spark, self.name), partition_by_day(), VISITOR_KEY)
        )

    def _append(self, table: Table, df: DataFrame) -> int:
        df = staged(df, self.name)
        if self.distinct and table.exists():
            stored = table.read(df.schema, table.on_days_of(df))
            df = staged(join_null_safe(df, stored, df.columns, "left_anti"), self.name)
        table.append(df)
        return df.count()
