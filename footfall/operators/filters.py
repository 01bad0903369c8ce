"""String filters on a single dimension column."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.text import contains_any, starts_with_any

_OPERATORS = {
    "exact": lambda text, values: text.isin(*values),
    "partial": contains_any,
    "begins_with": starts_with_any,
    "regexp": lambda text, values: text.rlike(
        "|".join(f"(?:{value})" for value in values)
    ),
    "exclude": lambda text, values: ~contains_any(text, values),
}


@dataclass(frozen=True)
class DimensionFilter:
    """Keeps strings that match any of `values` or, with `exclude`, that contain none of them.

    Supported operators are exact, partial, begins_with, regexp and exclude. Matching is
    case-sensitive, and nulls never pass a filter.
    """

    column: str
    operator: str
    values: tuple[str, ...]

    def __post_init__(self) -> None:
        if self.operator not in _OPERATORS:
            raise ValueError(
                f"unknown operator {self.operator!r}; use {', '.join(_OPERATORS)}"
            )
        if isinstance(self.values, str) or not self.values:
            raise ValueError("a filter needs a non-empty tuple of values")

    def passes(self, value: Column | None = None) -> Column:
        """Return a predicate on the filter's column, or on `value` if given, for `where` or `when`."""
        text = F.col(self.column) if value is None else value
        return _OPERATORS[self.operator](text, self.values)


def exact_filter(column: str, *values: str) -> DimensionFilter:
    """Build a filter that matches any of `values` exactly."""
    return DimensionFilter(column, "exact", values)


PAGEVIEW_FILTER = exact_filter("hit_type", "pageview")
