"""Partitioned Parquet tables that support appends, overwrites and updates.

Every change except `append` is a single dynamic partition overwrite. Spark stages the new
partitions and swaps them in once all tasks have succeeded, so a failed job leaves the table
unchanged, reruns are idempotent, and unaffected partitions are never rewritten.

The swap itself is not atomic, so a change that retains existing rows first writes the partitions'
new content to a write-ahead journal. The next load replays it to complete an interrupted swap.

A dynamic overwrite cannot empty a partition, and this module never deletes files itself. Instead, a
partition that loses all its rows is overwritten with one placeholder row, flagged `_vacant`, which
`read` filters out.
"""

import datetime as dt
import json
import re
import secrets
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, field, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.dates import is_one_of
from footfall.operators.joins import join_null_safe
from footfall.operators.selection import Selection
from footfall.session import (
    bounded_tasks,
    cached,
    create_empty_df,
    session_option,
    create_small_df,
)
from footfall.sinks import files, notes
from footfall.sinks.layouts import (
    DERIVED_COLUMN_PREFIX,
    PLACEHOLDER_COLUMN,
    PartitionLayout,
)
from footfall.sources.landing import read_files

_DATE_PARTITION_PATTERN = re.compile(r"\w+=(\d{4}-\d\d-\d\d)")
_DEFINITION_KEY = "definition"
_JOURNAL_KEY = "journal"
_JOURNAL_PARTITION_COLUMN = f"{DERIVED_COLUMN_PREFIX}journal"
_CHANGE_COLUMN = "_change"
_DYNAMIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "dynamic"}
_MIN_PARTITION_SIZE_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_ROWS_PER_RANGE = 200_000


@dataclass(frozen=True)
class Table:
    """A single-writer table at `path`. Readers do not need to know its partition `layout`.

    Each file is sorted by `sort_by`. In a `clustered` table, the files of each write also cover
    disjoint ranges of those columns, at the cost of a sampling pass.
    """

    spark: SparkSession
    path: str
    layout: PartitionLayout = field(default_factory=dict)
    sort_by: tuple[str, ...] = ()
    clustered: bool = False

    def exists(self) -> bool:
        """Return whether any row has ever been written."""
        return files.has_partitions(self.spark, self.path)

    def declare(self, schema: StructType) -> None:
        """Record the table's schema and settings in its metadata. Called on every write."""
        settings = {field.name: getattr(self, field.name) for field in fields(self)[2:]}
        columns = {column.name: column.dataType.simpleString() for column in schema}
        if self.definition().get("columns") != columns:
            self.write_note(
                _DEFINITION_KEY, json.dumps({"columns": columns, "settings": settings})
            )

    def definition(self) -> dict:
        """Return the declared `columns` and `settings`, or an empty dict for an unwritten table."""
        return json.loads(self.read_note(_DEFINITION_KEY) or "{}")

    def schema(self) -> StructType:
        """Return the declared schema."""
        columns = self.definition()["columns"]
        return StructType.fromDDL(
            ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
        )

    def read(
        self, schema: StructType | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the table. If `schema` is given, a missing table reads as empty.

        `where` may also reference the layout's partition columns to enable partition pruning.
        """
        if schema is None:
            stored_df = self._open(None)
            columns = [
                name
                for name in stored_df.columns
                if not name.startswith((DERIVED_COLUMN_PREFIX, PLACEHOLDER_COLUMN))
            ]
        else:
            stored_df, columns = self._scan(schema), schema.names
        return (stored_df if where is None else stored_df.filter(where)).selectExpr(
            *columns
        )

    def lookup(
        self, selection: Selection, schema: StructType | None = None
    ) -> DataFrame:
        """Read the rows matching `selection`. Files that cannot match cost only a footer read."""
        return selection.among(self.read(schema))

    def folder_days(self) -> set[dt.date]:
        """Return each partition's start date, if the top-level partitions are days or months."""
        dir_names = files.list_directory(self.spark, self.path) if self.exists() else []
        matches = filter(None, map(_DATE_PARTITION_PATTERN.fullmatch, dir_names))
        return {dt.date.fromisoformat(match[1]) for match in matches}

    def newest_folder_day(self) -> dt.date | None:
        """Return the latest partition date, or None if there is none."""
        return max(self.folder_days(), default=None)

    def in_folders_of(self, df: DataFrame) -> Column:
        """Build a `read` filter that prunes to the partitions containing the rows of `df`."""
        partition_keys = (
            df.selectExpr(_partition_key_expr(self.layout.values()))
            .distinct()
            .collect()
        )
        return F.expr(_partition_key_expr(self.layout)).isin(
            [partition_key for (partition_key,) in partition_keys]
        )

    def on_days_of(self, df: DataFrame) -> Column:
        """Build a `read` filter that matches the dates in `df` and prunes to its partitions."""
        date_partitions = (
            df.selectExpr("date", _partition_key_expr(self.layout.values()))
            .distinct()
            .collect()
        )
        partition_filter = F.expr(_partition_key_expr(self.layout)).isin(
            list({partition_key for _, partition_key in date_partitions})
        )
        return partition_filter & is_one_of("date", {day for day, _ in date_partitions})

    def prepare(self) -> None:
        """Replay the journal to complete any pending or interrupted partition swap."""
        if pending_change := self.read_note(_JOURNAL_KEY):
            change_id, schema, *in_place = json.loads(pending_change)
            journal_df = self.spark.read.schema(StructType.fromJson(schema)).parquet(
                self._journal()
            )
            output_df = journal_df.filter(F.col(_CHANGE_COLUMN) == change_id).drop(
                _CHANGE_COLUMN, _JOURNAL_PARTITION_COLUMN
            )
            if any(in_place):
                self._write(
                    output_df, "overwrite", _DYNAMIC_OVERWRITE_OPTIONS, in_place=True
                )
            else:
                self._overwrite(output_df)
            self.write_note(_JOURNAL_KEY, "")

    def append(self, df: DataFrame, distinct: bool = False) -> None:
        """Append `df` as new files, without reading or rewriting existing data.

        With `distinct`, `df` is deduplicated in the same shuffle that partitions it for writing.
        """
        # Use a random attempt ID, or the commit would pick up files left behind by a killed job.
        attempt_options = {
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31)
        }
        self.prepare()
        self._write(self._filed(df), "append", attempt_options, distinct=distinct)

    def replace_folders(self, df: DataFrame) -> None:
        """Overwrite every partition for which `df` has rows."""
        self.prepare()
        self._overwrite(self._filed(df))

    def replace_days(self, df: DataFrame, days: Collection[dt.date]) -> None:
        """Overwrite the daily partitions for `days` with the deduplicated rows of `df`.

        No existing rows are retained, so the journal is skipped. Rerun the write if interrupted.
        """
        self.prepare()
        (partition_column,) = self.layout
        partitions = (
            {partition_column: day} for day in self.folder_days().intersection(days)
        )
        affected_df = create_small_df(
            self.spark, partitions, f"{partition_column} date"
        )
        output_df = self._covering(
            self._filed(df.filter(is_one_of(partition_column, days))), affected_df
        )
        self._write(output_df, "overwrite", _DYNAMIC_OVERWRITE_OPTIONS, distinct=True)

    def replace_slices(
        self, df: DataFrame, keys: Sequence[str], also_clear: DataFrame | None = None
    ) -> None:
        """Replace the stored rows that match `df` on `keys`, which must determine the partition.

        Rows whose keys are absent from `df` are kept, unless those keys appear in `also_clear`.
        """
        self.prepare()
        replaces_whole_partitions = set(keys) == set(self.layout) and also_clear is None
        if replaces_whole_partitions or not self.exists():
            self._overwrite(self._filed(df))
            return
        with cached(df):
            keys_df = df.select(*keys)
            if also_clear is not None:
                keys_df = keys_df.unionByName(also_clear.select(*keys))
            affected_df = self._scan(df.schema).filter(self.in_folders_of(keys_df))
            retained_df = join_null_safe(affected_df, keys_df, keys, "left_anti")
            output_df = retained_df.unionByName(self._filed(df))
            self._rewrite(
                output_df
                if also_clear is None
                else self._covering(output_df, affected_df)
            )

    def replace_where(self, df: DataFrame, predicate: Column) -> None:
        """Replace the stored rows matching `predicate` with the rows of `df` that match it."""
        self.prepare()
        incoming_df = self._filed(df.filter(predicate))
        if not self.exists():
            self._overwrite(incoming_df)
            return
        with cached(incoming_df):
            stored_df = self._scan(df.schema)
            affected_df = stored_df.filter(
                self.in_folders_of(stored_df.filter(predicate).unionByName(incoming_df))
            )
            retained_df = affected_df.filter(~predicate.eqNullSafe(True))
            self._rewrite(
                self._covering(retained_df.unionByName(incoming_df), affected_df)
            )

    def update(self, df: DataFrame, key: str) -> None:
        """Update stored rows by unique `key`, moving them between partitions if needed.

        Rows whose key is not in the table are ignored.
        """
        self.prepare()
        stored_df = self._scan(df.schema)
        outdated_df = Selection(df.select(key)).among(stored_df)
        with cached(self._filed(df).join(outdated_df, key, "left_semi")) as updates_df:
            affected_df = stored_df.filter(
                self.in_folders_of(outdated_df.unionByName(updates_df))
            )
            retained_df = affected_df.join(updates_df, key, "left_anti")
            self._rewrite(
                self._covering(retained_df.unionByName(updates_df), affected_df)
            )

    def erase(self, selection: Selection, within: Column | None = None) -> int:
        """Hard-delete the selected rows from the table and journal, and return the deleted count.

        Only partitions with matching rows are rewritten, without a shuffle if the selection is
        broadcast. `within` may reference the partition columns to prune the search.
        """
        self.prepare()
        if not self.exists():
            return 0
        stored_df = self._scan(self.schema())
        matched_df = selection.among(
            stored_df if within is None else stored_df.filter(within)
        )
        partition_key = F.expr(_partition_key_expr(self.layout))
        counts_by_partition = dict(matched_df.groupBy(partition_key).count().collect())
        if counts_by_partition:
            affected_df = stored_df.filter(
                partition_key.isin(list(counts_by_partition))
            )
            retained_df = self._covering(
                selection.removed_from(affected_df), affected_df
            )
            self._rewrite(retained_df, in_place=selection.broadcast)
        if files.exists(self.spark, self._journal()):
            self._write_journal(self.spark.range(1).drop("id"), "")
        return sum(counts_by_partition.values())

    def compact(self, schema: StructType, partition_filter: Column) -> None:
        """Compact small files and deduplicate rows. The filter must select whole partitions."""
        self.prepare()
        self._rewrite(self._scan(schema).filter(partition_filter).distinct())

    def read_note(self, name: str) -> str:
        """Return the metadata note `name`, or an empty string if there is none."""
        return notes.read_note(self.spark, f"{self.path}/_{name}")

    def write_note(self, name: str, text: str) -> None:
        """Write a metadata note alongside the data. Parquet readers ignore it."""
        notes.write_note(self.spark, f"{self.path}/_{name}", text)

    def _filed(self, df: DataFrame) -> DataFrame:
        """Add the derived partition columns and the placeholder flag to `df`."""
        derived_exprs = (
            f"{expr} AS {name}" for name, expr in self.layout.items() if name != expr
        )
        return df.selectExpr("*", *derived_exprs, f"false AS {PLACEHOLDER_COLUMN}")

    def _scan(self, schema: StructType) -> DataFrame:
        empty_df = self._filed(create_empty_df(self.spark, schema))
        return self._open(empty_df.schema) if self.exists() else empty_df

    def _open(self, schema: StructType | None) -> DataFrame:
        return read_files(self.spark, [self.path], "parquet", schema).filter(
            f"NOT {PLACEHOLDER_COLUMN}"
        )

    def _covering(self, output_df: DataFrame, affected_df: DataFrame) -> DataFrame:
        """Add a placeholder row for each partition of `affected_df` missing from `output_df`."""
        empty_partitions_df = (
            affected_df.select(*self.layout)
            .distinct()
            .subtract(output_df.select(*self.layout).distinct())
        )
        placeholders_df = empty_partitions_df.withColumn(
            PLACEHOLDER_COLUMN, F.lit(True)
        )
        return output_df.unionByName(placeholders_df, allowMissingColumns=True)

    def _journal(self) -> str:
        return f"{self.path}/_{_JOURNAL_KEY}/rows"

    def _rewrite(self, output_df: DataFrame, in_place: bool = False) -> None:
        """Overwrite partitions via the journal. Set `in_place` if rows are still grouped by file."""
        # An empty change leaves the previous journal in place, so tag rows with their change ID.
        change_id = secrets.token_hex()
        schema = self._write_journal(output_df, change_id)
        self.write_note(
            _JOURNAL_KEY, json.dumps([change_id, schema.jsonValue(), in_place])
        )
        self.prepare()

    def _write_journal(self, output_df: DataFrame, change_id: str) -> StructType:
        journal_columns = {
            _CHANGE_COLUMN: F.lit(change_id),
            _JOURNAL_PARTITION_COLUMN: F.lit(0),
        }
        journal_df = output_df.withColumns(journal_columns)
        with bounded_tasks(output_df.sparkSession):
            journal_df.write.options(**_DYNAMIC_OVERWRITE_OPTIONS).parquet(
                self._journal(), "overwrite", _JOURNAL_PARTITION_COLUMN
            )
        return journal_df.schema

    def _overwrite(self, output_df: DataFrame) -> None:
        self._write(output_df, "overwrite", _DYNAMIC_OVERWRITE_OPTIONS)

    def _write(
        self,
        output_df: DataFrame,
        mode: str,
        options: dict,
        *,
        distinct: bool = False,
        in_place: bool = False,
    ) -> None:
        if not self.layout:
            raise ValueError(f"writing to {self.path} needs its layout")
        derived_columns = (name for name, expr in self.layout.items() if name != expr)
        self.declare(output_df.drop(PLACEHOLDER_COLUMN, *derived_columns).schema)
        # Repartition so that a large partition spans many tasks and a small one yields one file.
        sort_columns = dict.fromkeys([*self.layout, *self.sort_by])
        if in_place:
            partitioned_df = output_df
        elif self.clustered or distinct:
            partitioned_df = _repartition_by_bounded_range(
                output_df, list(sort_columns)
            )
        else:
            partitioned_df = output_df.hint("rebalance", *self.layout)
        sorted_df = (
            partitioned_df.distinct() if distinct else partitioned_df
        ).sortWithinPartitions(*sort_columns)
        # File creation dominates the cost of small writes, so parallelize even tiny partitions.
        min_size_override = session_option(
            output_df.sparkSession, _MIN_PARTITION_SIZE_SETTING, "1b"
        )
        with min_size_override, bounded_tasks(output_df.sparkSession):
            writer = sorted_df.write.mode(mode).options(**options)
            writer.partitionBy(*self.layout).parquet(self.path)


def _repartition_by_bounded_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition `df` into bounded-size ranges. Spark coalesces ranges but never splits them."""
    num_partitions = df.count() // _ROWS_PER_RANGE + 1
    if num_partitions > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartitionByRange(num_partitions, *columns)
    return df.repartitionByRange(*columns)


def _partition_key_expr(exprs: Iterable[str]) -> str:
    return f"string(struct({', '.join(exprs)}))"
