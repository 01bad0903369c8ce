"""Filter a large table by a table of keys, using predicate pushdown to minimize the scan."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_IN_LIST_KEYS = 256
# Types whose values round-trip through Python as the same literal in any time zone.
_LITERAL_TYPES = {"boolean", "int", "bigint", "string", "date"}


@dataclass(frozen=True, eq=False)
class Selection:
    """Selects the rows that match `wanted` on `keys`, which default to all of its columns.

    `condition` is an additional SQL join predicate that refers to the matching row as ``wanted``.
    Null keys never match. `wanted` is evaluated several times, so it should be materialized or
    cached. With `broadcast`, the input rows keep their partitioning and order.
    """

    wanted: DataFrame
    keys: tuple[str, ...] = ()
    condition: str = "true"
    broadcast: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "keys", self.keys or tuple(self.wanted.columns))

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` that match the selection (semi join)."""
        return self._joined(df.filter(self._bounds()), "left_semi")

    def removed_from(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` that do not match (anti join). `df` may be streaming."""
        return self._joined(df, "left_anti")

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        join_conditions = [
            *(f"{key} = wanted.{key}" for key in self.keys),
            f"({self.condition})",
        ]
        lookup = self.wanted.selectExpr("struct(*) AS wanted")
        lookup = F.broadcast(lookup) if self.broadcast else lookup
        return df.join(lookup, F.expr(" AND ".join(join_conditions)), how)

    def _bounds(self) -> Column:
        """Build a pre-filter that all selected rows pass: an IN list for few keys, else a range.

        It is pushed down to the scan, where Parquet statistics and dictionaries skip files and
        pages. Dates always use an IN list, so that one late-arriving row does not widen the scan
        to every day in between.
        """
        keys_df = self.wanted.select(*self.keys)
        predicate = F.lit(True)
        pushdown_dtypes = {
            name: dtype for name, dtype in keys_df.dtypes if dtype in _LITERAL_TYPES
        }
        key_rows = keys_df.take(_MAX_IN_LIST_KEYS + 1)
        if len(key_rows) <= _MAX_IN_LIST_KEYS:
            for name in pushdown_dtypes:
                predicate &= F.col(name).isin(list({row[name] for row in key_rows}))
        elif pushdown_dtypes:
            agg_exprs = (
                (
                    F.collect_set(name)
                    if dtype == "date"
                    else F.array(F.min(name), F.max(name))
                )
                for name, dtype in pushdown_dtypes.items()
            )
            for (name, dtype), values in zip(
                pushdown_dtypes.items(), keys_df.agg(*agg_exprs).first()
            ):
                predicate &= (
                    F.col(name).isin(values)
                    if dtype == "date"
                    else F.col(name).between(*values)
                )
        return predicate
