"""Column expressions for trimming, truncating, splitting and matching strings."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions import ColumnOrName, as_column

NOT_SET = "(not set)"

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` leaves tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def truncate_text(text: ColumnOrName, max_length: int) -> Column:
    """Truncate text to `max_length` code points so that it fits a warehouse column."""
    return F.substring(text, 1, max_length)


def fill_not_set(text: ColumnOrName) -> Column:
    """Replace a null dimension value with the ``(not set)`` placeholder used in reports."""
    return F.coalesce(text, F.lit(NOT_SET))


def contains_any(text: ColumnOrName, parts: Iterable[str]) -> Column:
    """Check whether text contains any of the literal substrings in `parts`; null for null text."""
    text = as_column(text)
    return reduce(or_, [text.contains(part) for part in parts], F.lit(False))


def starts_with_any(text: ColumnOrName, prefixes: Iterable[str]) -> Column:
    """Check whether text starts with any of `prefixes`. Supports Parquet predicate pushdown."""
    text = as_column(text)
    return reduce(or_, [text.startswith(prefix) for prefix in prefixes], F.lit(False))


def substring_after(text: Column, delimiter: Column) -> Column:
    """Return the substring after the first occurrence of `delimiter`, which must be present."""
    return F.substr(text, F.position(delimiter, text) + F.length(delimiter))


def split_part_at(text: ColumnOrName, separator: str, index: int | Column) -> Column:
    """Split on a literal separator and return the part at 0-based `index`, or null if out of range."""
    return F.get(split_literal(text, separator), index)


def split_literal(text: ColumnOrName, separator: str, limit: int = -1) -> Column:
    """Split on a literal (non-regex) separator, keeping empty strings."""
    pattern = "".join(char if char.isalnum() else "\\" + char for char in separator)
    return F.split(text, pattern, limit)
