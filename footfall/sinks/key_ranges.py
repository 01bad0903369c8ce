"""Min/max key statistics for data skipping.

Bounds are plain JSON values with the same sort order as the keys. Each range is named by column and
type category, so a lookup using a different type finds no matching range and prunes nothing.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KeyRanges = Mapping[str, Sequence[int | str]]

# Category and order-preserving SQL encoding of each supported type. Strings are compared by prefix.
_ORDERABLE_TYPES = {
    "int": ("number", "{}"),
    "bigint": ("number", "{}"),
    "date": ("day", "unix_date({})"),
    "string": ("text", "hex(substring(binary({}), 1, 256))"),
}


def build_range_aggregates(df: DataFrame, keys: Sequence[str]) -> dict[str, Column]:
    """Return a ``[min, max]`` aggregate for each key of a supported type, keyed by range name."""
    aggregates = {}
    for key, data_type in df.select(*keys).dtypes:
        if data_type in _ORDERABLE_TYPES:
            category, template = _ORDERABLE_TYPES[data_type]
            bounds = (
                F.expr(template.format(f"{agg_func}({key})"))
                for agg_func in ("min", "max")
            )
            aggregates[f"{key} {category}"] = F.array(*bounds)
    return aggregates


def merge_key_ranges(
    names: Iterable[str], groups: Iterable[Sequence[Sequence]]
) -> KeyRanges:
    """Merge the per-group results of `build_range_aggregates` into ranges covering all `groups`."""
    ranges = {}
    for name, group_ranges in zip(names, zip(*groups)):
        if bounds := [
            bound for min_max in group_ranges for bound in min_max if bound is not None
        ]:
            ranges[name] = [min(bounds), max(bounds)]
    return ranges


def key_ranges_overlap(left: KeyRanges, right: KeyRanges) -> bool:
    """Return True unless the ranges are disjoint in at least one shared column."""
    pairs = ((left[name], right[name]) for name in left.keys() & right.keys())
    return all(a[0] <= b[1] and b[0] <= a[1] for a, b in pairs)
