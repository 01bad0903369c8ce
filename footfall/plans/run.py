"""Run context for a load: business date, warehouse location and options."""

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession

from footfall.functions.dates import ONE_DAY, DateRange, local_day
from footfall.operators.joins import is_broadcastable
from footfall.operators.selection import Selection
from footfall.plans.arrivals import FileLedger
from footfall.plans.target import RepairOptions, LoadTarget
from footfall.session import new_scratch_path
from footfall.settings import DEFAULT_RUN_DATE
from footfall.sinks.audit import AuditLog
from footfall.sinks.keyed import KeyedTable
from footfall.sinks.layouts import PartitionLayout, partition_by_day
from footfall.sinks.named import NamedTable
from footfall.sinks.table import Table
from footfall.sources.tables import DataDir, Inputs

AUDIT_TABLE = "load_audit"


@dataclass(frozen=True)
class Run:
    """The business date and time of a run, and the folder that holds its tables.

    Jobs never read the clock, so any past run can be repeated. Without a `warehouse`, each job
    starts from an empty one in scratch space. If it is `traced`, the rows that it catches up or
    restates get its date as `run_date`, and a `load_mode`; a table is traced always or never.
    With a `namespace`, the daily tables that it creates are published there for plain SQL.
    """

    date: dt.date = DEFAULT_RUN_DATE
    warehouse: str | None = None
    time: dt.time = dt.time(12)
    mending: RepairOptions = RepairOptions()
    traced: bool = False
    namespace: str | None = None

    @property
    def moment(self) -> dt.datetime:
        """The run date and time as a datetime."""
        return dt.datetime.combine(self.date, self.time)

    @property
    def settled(self) -> dt.date:
        """The latest date whose data is assumed to be complete and can be loaded as final."""
        return self.days_ago(2)

    def days_ago(self, days: int) -> dt.date:
        """Return the date `days` days before the run date."""
        return self.date - days * ONE_DAY

    def recent(self, start_days_ago: int, end_days_ago: int = 0) -> DateRange:
        """Return the range from `start_days_ago` to `end_days_ago` days before the run date."""
        return DateRange(self.days_ago(start_days_ago), self.days_ago(end_days_ago))

    def located(self, spark: SparkSession) -> "Run":
        """Return a copy with the warehouse path resolved, so that multiple steps can share it."""
        return replace(
            self, warehouse=self.warehouse or new_scratch_path(spark, "warehouse")
        )

    def path(self, spark: SparkSession, name: str) -> str:
        """Return the path of a table or model in the warehouse."""
        return f"{self.located(spark).warehouse.rstrip('/')}/{name}"

    def audit(self, spark: SparkSession) -> AuditLog:
        """Return the warehouse's audit log."""
        return AuditLog(spark, self.path(spark, AUDIT_TABLE))

    def ledger(
        self,
        spark: SparkSession,
        load_name: str,
        table: str,
        day: str | Column | None = None,
    ) -> FileLedger:
        """Return the ledger of `table` files processed by a load, optionally dated by `day`."""
        return FileLedger(
            spark, self.path(spark, f"absorbed_files/{load_name}"), table, day
        )

    def file_index(self, spark: SparkSession, feed: str) -> KeyedTable:
        """Return the index of files loaded from a mirrored `feed`."""
        return KeyedTable(spark, self.path(spark, f"file_index/{feed}"), ("file",))

    def erasures(self, spark: SparkSession) -> KeyedTable:
        """Return the table of each erased `user_id` and the `cutoff` before which hits are dropped."""
        return KeyedTable(spark, self.path(spark, "erased_visitors"), ("user_id",))

    def screened(self, spark: SparkSession, data_dir: DataDir) -> Inputs:
        """Return the inputs, excluding hits that have been erased from the warehouse."""
        inputs = Inputs.of(data_dir)
        if not self.warehouse or not (erasure_table := self.erasures(spark)).exists():
            return inputs
        return replace(
            inputs,
            barred={**inputs.barred, "hits": hits_before_cutoff(erasure_table.read())},
        )

    def daily_table(self, table: Table, date_column: str = "date") -> Table:
        """Return `table`, as a `NamedTable` if this or an earlier run publishes it to a namespace."""
        settings = table.definition().get("settings")
        if settings and self.namespace and "namespace" not in settings:
            raise ValueError(
                f"{table.path} is not a named table; publish to another location"
            )
        if not (namespace := self.namespace or (settings or {}).get("namespace")):
            return table
        layout_args = partition_by_day(date_column), table.sort_by, table.clustered
        return NamedTable(table.spark, table.path, *layout_args, namespace=namespace)

    def target(
        self,
        spark: SparkSession,
        job: str,
        layout: PartitionLayout,
        *,
        table: str | None = None,
        date_column: str = "date",
        series: tuple[str, ...] = (),
    ) -> LoadTarget:
        """Build the load target for `job`. The `table` name defaults to the job name."""
        run = self.located(spark)
        output_table = Table(
            spark, run.path(spark, table or job), layout, sort_by=(date_column,)
        )
        output_table = run.daily_table(output_table, date_column)
        lineage_date = self.date if self.traced else None
        return LoadTarget(
            job,
            output_table,
            run.audit(spark),
            date_column,
            series,
            self.mending,
            lineage_date,
        )


def hits_before_cutoff(erasures_df: DataFrame) -> Selection:
    """Select the rows of each erased `user_id` whose `ts` is before the user's `cutoff`."""
    cutoffs_df = erasures_df.select("user_id", "cutoff")
    return Selection(
        cutoffs_df,
        ("user_id",),
        "ts < wanted.cutoff",
        broadcast=is_broadcastable(cutoffs_df),
    )


def days_through_cutoff(erasures_df: DataFrame) -> Selection:
    """Select the rows of each erased `user_id` whose `date` is on or before the `cutoff` date."""
    cutoff_dates_df = erasures_df.select(
        "user_id", local_day("cutoff").alias("last_day")
    )
    return Selection(cutoff_dates_df, ("user_id",), "date <= wanted.last_day")


AD_HOC_RUN = Run()
