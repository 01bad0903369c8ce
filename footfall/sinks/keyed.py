"""LSM-style tables whose upsert and lookup cost scales with the number of keys, not table size.

Each change is written as a new layer, whose keys shadow the same keys in all older layers. A
deleted key gets a tombstone, which shadows older rows and is excluded from reads. A manifest lists
the active layers, and writing it commits the change. A layer's directory is reused only once it is
no longer listed, so a load that is killed at any point leaves the table unchanged.

Each layer is hash-partitioned by key, and each partition is sorted. The manifest also records each
layer's key range. A key lookup opens one partition in each layer whose range contains the key, and
reads only the Parquet pages whose range contains it. Layers with disjoint ranges, such as those for
different days or increasing ids, cannot shadow each other and are read without a join.

Once several newer layers are together as large as an older one, they are compacted with it. This
keeps both the number of layers and the write amplification logarithmic.
"""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.operators.selection import Selection
from footfall.operators.shaping import union_by_name
from footfall.session import cached, create_empty_df
from footfall.sinks.key_ranges import (
    KeyRanges,
    key_ranges_overlap,
    build_range_aggregates,
    merge_key_ranges,
)
from footfall.sinks.layouts import DERIVED_COLUMN_PREFIX, PLACEHOLDER_COLUMN
from footfall.sinks.table import Table
from footfall.sources.landing import read_files

_LAYER = f"{DERIVED_COLUMN_PREFIX}layer"
_PART = f"{DERIVED_COLUMN_PREFIX}part"
_TOMBSTONE_COLUMN = "_withdrawn"
_LAYERS_METADATA_KEY = "layers"
_COMPACTION_FAN_IN = 4

# Keys hash into this many buckets, which each layer maps to a power-of-two number of partitions.
# A layer uses up to _FEW_PARTS partitions at about _HANDFUL_ROWS rows each, and adds more only once
# those reach _FULL_ROWS rows each.
_NUM_BUCKETS = 4096
_FEW_PARTS = 8
_HANDFUL_ROWS = 16
_FULL_ROWS = 1 << 20


class _KeyFilter(NamedTuple):
    buckets: Collection[int]
    ranges: KeyRanges


_ALL_KEYS = _KeyFilter(range(_NUM_BUCKETS), {})


class _Layer(NamedTuple):
    folder: int
    rows: int
    parts: int
    filled: list[int]
    ranges: KeyRanges = _ALL_KEYS.ranges

    def parts_of(self, key_filter: _KeyFilter) -> list[int]:
        if not key_ranges_overlap(self.ranges, key_filter.ranges):
            return []
        return sorted(
            {bucket % self.parts for bucket in key_filter.buckets}.intersection(
                self.filled
            )
        )


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table at `path`. Its `keys` must be non-null, but need not be unique.

    Rows are hash-partitioned by `spread_by`, a subset of the keys that defaults to all of them. A
    lookup that omits one of those columns scans every partition.
    """

    spark: SparkSession
    path: str
    keys: tuple[str, ...]
    spread_by: tuple[str, ...] = ()

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Self | None:
        """Open the keyed table at `path`, or return None if there is none."""
        manifest = cls(spark, path, ())._note()
        return (
            cls(spark, path, tuple(manifest["keys"]), tuple(manifest["spread_by"]))
            if manifest
            else None
        )

    def exists(self) -> bool:
        """Return whether any change has been committed."""
        return bool(self._note())

    def version(self) -> int:
        """Return the number of committed changes."""
        return self._note().get("version", 0)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current rows. If `schema` is given, a missing table reads as empty."""
        return self._current(_ALL_KEYS, schema)

    def lookup(
        self, selection: Selection, schema: StructType | None = None
    ) -> DataFrame:
        """Read the current rows that match `selection`."""
        if not self.exists():
            return self.read(schema)
        return selection.among(self._current(self._search_for(selection), schema))

    def replace(self, rows: DataFrame, withdrawn: DataFrame | None = None) -> int:
        """Upsert `rows`, replacing all stored rows with the same keys, and return the input count.

        Keys that appear only in `withdrawn` are deleted in the same commit.
        """
        changes_df = rows.withColumn(_TOMBSTONE_COLUMN, F.lit(False))
        layers = self._layers()
        if withdrawn is not None and layers:
            tombstones = (
                withdrawn.select(*self.keys)
                .distinct()
                .withColumn(_TOMBSTONE_COLUMN, F.lit(True))
            )
            changes_df = union_by_name([changes_df, tombstones])
        with cached(changes_df):
            layer, upserted_count = self._write(changes_df, layers)
        if layer.rows:
            self._commit([*layers, layer], self.version() + 1)
        self._compact()
        return upserted_count

    def merge(
        self, rows: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> int:
        """Upsert the result of calling `combine` on the stored rows with matching keys and `rows`.

        `combine` must pass rows with new keys through unchanged.
        """
        if not self.exists():
            return self.replace(rows)
        self.prepare()
        with cached(rows):
            existing_df = self.lookup(Selection(rows.select(*self.keys)), rows.schema)
            return self.replace(combine(existing_df, rows).select(rows.columns))

    def erase(self, selection: Selection) -> int:
        """Hard-delete the selected keys and their history, and return the current rows deleted.

        Unlike a tombstone, this leaves no copy in any layer, active or not. Only partitions with
        matching rows are rewritten. The selection must match either all rows of a key or none.
        """
        if not self.exists():
            return 0
        self.prepare()
        key_filter = self._search_for(selection)
        is_pruned = F.lit(False)
        deleted_count = selection.among(self._current(key_filter, None)).count()
        for layer in self._layers():
            pruned_partitions = set(layer.filled).difference(layer.parts_of(key_filter))
            is_pruned |= (F.col(_LAYER) == layer.folder) & F.col(_PART).isin(
                list(pruned_partitions)
            )
        self._folders().erase(selection, within=~is_pruned)
        return deleted_count

    def prepare(self) -> None:
        """Complete any hard delete that was interrupted while swapping partitions in."""
        self._folders().prepare()

    def _compact(self) -> None:
        layers = self._layers()
        for start in range(len(layers) - _COMPACTION_FAN_IN + 1):
            base_size, *newer_sizes = (layer.rows for layer in layers[start:])
            if sum(newer_sizes) >= base_size:
                merged_df = self._unhidden(layers[start:], _ALL_KEYS)
                merged_layer, _ = self._write(
                    merged_df if start else merged_df.filter(~F.col(_TOMBSTONE_COLUMN)),
                    layers,
                )
                self._commit([*layers[:start], merged_layer], self.version())
                return

    def _current(self, key_filter: _KeyFilter, schema: StructType | None) -> DataFrame:
        if not self.exists():
            if schema is None:
                raise FileNotFoundError(f"there is no table at {self.path}")
            return create_empty_df(self.spark, schema)
        current_df = (
            self._unhidden(self._layers(), key_filter)
            .filter(~F.col(_TOMBSTONE_COLUMN))
            .drop(_TOMBSTONE_COLUMN)
        )
        return current_df.select(schema.names) if schema else current_df

    def _unhidden(self, layers: Sequence[_Layer], key_filter: _KeyFilter) -> DataFrame:
        """Return unshadowed rows and tombstones. Only correct for keys that match `key_filter`."""
        data_fields = [
            field
            for field in self._folders().schema()
            if field.name not in (_LAYER, _PART)
        ]
        file_schema = StructType([*data_fields]).add(PLACEHOLDER_COLUMN, "boolean")
        layer_scans = []
        for layer in layers:
            layer_path = f"{self.path}/{_LAYER}={layer.folder}"
            if partition_paths := [
                f"{layer_path}/{_PART}={partition}"
                for partition in layer.parts_of(key_filter)
            ]:
                layer_df = read_files(
                    self.spark, partition_paths, "parquet", file_schema
                )
                layer_scans.append(
                    (
                        layer.ranges,
                        layer_df.filter(~F.col(PLACEHOLDER_COLUMN)).drop(
                            PLACEHOLDER_COLUMN
                        ),
                    )
                )
        if not layer_scans:
            return create_empty_df(self.spark, StructType(data_fields))
        visible_dfs = []
        for position, (ranges, df) in enumerate(layer_scans, 1):
            shadowing_dfs = [
                newer_df
                for newer_ranges, newer_df in layer_scans[position:]
                if key_ranges_overlap(ranges, newer_ranges)
            ]
            if shadowing_dfs:
                df = df.join(union_by_name(shadowing_dfs), list(self.keys), "left_anti")
            visible_dfs.append(df)
        return union_by_name(reversed(visible_dfs))

    def _write(
        self, rows: DataFrame, active_layers: Sequence[_Layer]
    ) -> tuple[_Layer, int]:
        """Write a layer without committing it, and return it with its non-tombstone row count."""
        range_aggs = build_range_aggregates(rows, self.keys)
        grouped = rows.groupBy(self._bucket().alias("bucket"), _TOMBSTONE_COLUMN)
        bucket_stats = grouped.agg(F.count("*"), *range_aggs.values()).collect()
        bucket_counts = [stats[:3] for stats in bucket_stats]
        total_rows = sum(row_count for *_, row_count in bucket_counts)
        target_partitions = max(
            total_rows // _FULL_ROWS, min(total_rows // _HANDFUL_ROWS, _FEW_PARTS), 1
        )
        num_partitions = min(1 << (target_partitions - 1).bit_length(), _NUM_BUCKETS)
        used_ids = {layer.folder for layer in active_layers}
        layer_id = next(candidate for candidate in count() if candidate not in used_ids)
        if total_rows:
            partition_columns = {
                _LAYER: F.lit(layer_id),
                _PART: self._bucket() % num_partitions,
            }
            self._folders().replace_folders(rows.withColumns(partition_columns))
        non_empty_partitions = sorted(
            {bucket % num_partitions for bucket, *_ in bucket_counts}
        )
        layer = _Layer(
            layer_id,
            total_rows,
            num_partitions,
            non_empty_partitions,
            merge_key_ranges(range_aggs, (stats[3:] for stats in bucket_stats)),
        )
        return layer, sum(
            row_count
            for _, is_tombstone, row_count in bucket_counts
            if not is_tombstone
        )

    def _bucket(self) -> Column:
        # Cast to string so that a key hashes the same regardless of its integer width.
        string_keys = (F.col(key).cast("string") for key in self.spread_by or self.keys)
        return F.pmod(F.xxhash64(*string_keys), F.lit(_NUM_BUCKETS)).cast("int")

    def _search_for(self, selection: Selection) -> _KeyFilter:
        range_aggs = build_range_aggregates(selection.wanted, selection.keys)
        has_bucket_keys = set(self.spread_by or self.keys).issubset(selection.keys)
        buckets_agg = F.collect_set(self._bucket() if has_bucket_keys else F.lit(0))
        buckets, *bounds = selection.wanted.agg(
            buckets_agg, *range_aggs.values()
        ).first()
        return _KeyFilter(
            buckets if has_bucket_keys else _ALL_KEYS.buckets,
            merge_key_ranges(range_aggs, [bounds]),
        )

    def _folders(self) -> Table:
        return Table(self.spark, self.path, {_LAYER: _LAYER, _PART: _PART}, self.keys)

    def _note(self) -> dict:
        return json.loads(self._folders().read_note(_LAYERS_METADATA_KEY) or "{}")

    def _layers(self) -> list[_Layer]:
        return [_Layer(*layer) for layer in self._note().get("layers", [])]

    def _commit(self, layers: Sequence[_Layer], version: int) -> None:
        manifest = dict(
            keys=self.keys, spread_by=self.spread_by, version=version, layers=layers
        )
        self._folders().write_note(_LAYERS_METADATA_KEY, json.dumps(manifest))
