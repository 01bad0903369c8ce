"""Typed tables kept in sync with landing files as they are added, modified and deleted.

Every row records its source `file`. For each loaded file, an index stores a fingerprint (`stamp`)
and the slices of each table that it contributed to. Diffing the index against a file listing
detects changes without opening any files. New files are appended. For a replaced or withdrawn file,
the index identifies the slices with stale rows, and only their partitions are rewritten.

Writing files to the index is the commit point. Slices are recorded in the table metadata before
they are written, so the next run can clean up partial output from a failed run.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.operators.joins import join_skewed, join_null_safe
from footfall.operators.shaping import union_by_name
from footfall.session import create_small_df, staged, temporary_stages
from footfall.sinks.keyed import KeyedTable
from footfall.sinks.table import Table
from footfall.sources.landing import iter_file_batches

_SLICES_METADATA_KEY = "slices"

# Parses a subset of a file listing into one DataFrame per output, keyed by output name.
Parser = Callable[[DataFrame], Mapping[str, DataFrame]]


@dataclass(frozen=True)
class MirrorOutput:
    """A mirrored `table`. Slice columns have low cardinality and determine the partition."""

    table: Table
    schema: str
    slice_schema: str

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the stored rows."""
        return self.table.read(StructType.fromDDL(self.schema), where)

    def changed_slices(self) -> DataFrame:
        """Return the slices awaiting a downstream refresh, each with its last-changed `version`."""
        changed = self._noted()["changed"].items()
        records = (json.loads(key) | {"version": version} for key, version in changed)
        return create_small_df(
            self.table.spark, records, f"{self.slice_schema}, version int"
        )

    def settle(self, slices: DataFrame) -> None:
        """Record that all downstream data derived from `slices` has been refreshed."""
        metadata = self._noted()
        refreshed = self._sizes(slices)
        pending = {
            key: version
            for key, version in metadata["changed"].items()
            if key not in refreshed
        }
        self.table.write_note(
            _SLICES_METADATA_KEY, json.dumps(metadata | {"changed": pending})
        )

    def slice(self) -> Column:
        """Return the slice columns as a struct."""
        return F.struct(*StructType.fromDDL(self.slice_schema).names)

    def write(
        self,
        rows: DataFrame,
        stale_slices: DataFrame,
        retained_files: DataFrame,
        version: int,
    ) -> int:
        """Write `rows` and return the row count.

        Existing rows in `stale_slices` are kept only if they come from `retained_files`.
        """
        metadata = self._noted()
        row_counts = self._sizes(rows)
        stale_keys = set(self._sizes(stale_slices))
        stale_keys.update(
            key
            for key, slice_version in metadata["changed"].items()
            if slice_version == version
        )
        affected_keys = stale_keys.union(row_counts)
        metadata["changed"] |= dict.fromkeys(affected_keys, version)
        self.table.write_note(_SLICES_METADATA_KEY, json.dumps(metadata))
        if stale_keys:
            slices = create_small_df(
                self.table.spark, map(json.loads, affected_keys), self.slice_schema
            )
            partition_rows = self.read(self.table.in_folders_of(slices))
            stored = join_null_safe(partition_rows, slices, slices.columns, "left_semi")
            merged = rows.unionByName(
                join_skewed(stored, retained_files, ["file"], "left_semi")
            )
            self.table.replace_slices(
                staged(merged, "mirrored"), slices.columns, slices
            )
        elif affected_keys:
            self.table.append(rows)
        return sum(row_counts.values())

    def is_ahead_of(self, version: int) -> bool:
        """Return whether a run started writing the next version without committing it."""
        return version + 1 in self._noted()["changed"].values()

    def _sizes(self, rows: DataFrame) -> dict[str, int]:
        """Count `rows` per slice, keyed by the JSON-encoded slice."""
        row_counts = rows.groupBy(self.slice().alias("slice")).count()
        return dict(row_counts.select(F.to_json("slice"), "count").collect())

    def _noted(self) -> dict:
        return json.loads(
            self.table.read_note(_SLICES_METADATA_KEY) or '{"changed": {}}'
        )


@dataclass(frozen=True)
class Mirror:
    """Named `outputs` derived from a set of source files, and the `index` tracking those files."""

    index: KeyedTable
    outputs: Mapping[str, MirrorOutput]

    def files(self) -> DataFrame:
        """Return each loaded `file` with its `stamp` and one column of slices per output."""
        slice_fields = (
            f"{name} array<struct<{out.slice_schema}>>"
            for name, out in self.outputs.items()
        )
        return self.index.read(
            StructType.fromDDL(f"file string, stamp string, {', '.join(slice_fields)}")
        )

    def absorb(
        self,
        listing: DataFrame,
        parse: Parser,
        withdrawn: Column | bool = False,
        reprocess: Column | bool = False,
        batched: bool = True,
    ) -> Counter[str]:
        """Load each `file` in `listing` that is new or whose listing row has changed.

        `withdrawn` and `reprocess` are predicates on the rows of `files`. Because landing
        directories may be cleaned up, files that are no longer listed keep their rows unless they
        match `withdrawn`. Files matching `reprocess` are read again even if unchanged. If `parse`
        can handle any number of files, disable `batched` to avoid one commit per batch.

        Returns the number of rows written per output, or an empty counter if no file changed.
        """
        for output in self.outputs.values():
            output.table.prepare()
        fingerprinted = listing.withColumn(
            "listed", F.sha2(F.to_json(F.struct("*")), 256)
        )
        is_changed = ~F.col("listed").eqNullSafe(F.col("stamp")) | F.lit(reprocess)
        is_pending = F.when(F.col("listed").isNull(), F.lit(withdrawn)).otherwise(
            is_changed
        )
        pending_files = fingerprinted.join(self.files(), "file", "full").filter(
            is_pending
        )

        needs_recovery = any(
            out.is_ahead_of(self.index.version()) for out in self.outputs.values()
        )
        spark, row_counts = self.index.spark, Counter()
        for batch, is_empty in _iter_pending_batches(pending_files, batched):
            if needs_recovery or not is_empty:
                listed_files = batch.filter("listed IS NOT NULL").select(
                    listing.columns
                )
                with temporary_stages(spark):
                    row_counts.update(self._commit(batch, parse(listed_files)))
        return row_counts

    def _commit(
        self, batch: DataFrame, parsed: Mapping[str, DataFrame]
    ) -> dict[str, int]:
        version = self.index.version() + 1
        indexed = batch.filter("stamp IS NOT NULL")
        row_counts = {}
        retained_files = self.files().join(indexed, "file", "left_anti").select("file")
        index_parts = [batch.filter("listed IS NOT NULL").select("file", "listed")]
        for name, output in self.outputs.items():
            rows = parsed[name].select(StructType.fromDDL(output.schema).names)
            row_counts[name] = output.write(
                rows, indexed.select(F.inline(name)), retained_files, version
            )
            index_parts.append(
                rows.select("file", output.slice().alias(name)).distinct()
            )
        slice_aggs = (F.collect_list(name).alias(name) for name in self.outputs)
        entries = (
            union_by_name(index_parts)
            .groupBy("file")
            .agg(F.max("listed").alias("stamp"), *slice_aggs)
        )
        self.index.replace(entries, withdrawn=indexed.filter("listed IS NULL"))
        return row_counts


def _iter_pending_batches(
    pending_files: DataFrame, batched: bool
) -> Iterator[tuple[DataFrame, bool]]:
    """Snapshot `pending_files` and yield (batch, is_empty) pairs.

    Batches are bounded in size if `batched` is set; otherwise all files form a single batch.
    """
    if batched:
        for file_batch in iter_file_batches(pending_files):
            yield pending_files.sparkSession.createDataFrame(
                file_batch, pending_files.schema
            ), not len(file_batch)
    else:
        snapshot = staged(pending_files, "due")
        yield snapshot, snapshot.isEmpty()
