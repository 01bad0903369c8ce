"""Column expressions for decoding and parsing URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions import ColumnOrName
from footfall.functions.text import split_literal


def percent_decode(url: ColumnOrName) -> Column:
    """Decode ``%XX`` escapes as UTF-8 in a single pass, without failing on malformed input.

    A ``+`` or an unescaped ``%`` is left unchanged, and each invalid UTF-8 byte becomes U+FFFD.
    """
    escaped_url = F.regexp_replace(url, r"%(?!\p{XDigit}{2})", "%25")
    escaped_url = F.replace(escaped_url, F.lit("+"), F.lit("%2B"))
    # Otherwise the JVM would collapse the three bytes of an encoded surrogate into a single U+FFFD.
    escaped_url = F.regexp_replace(escaped_url, "(?i)%ED(?=%[AB])", "%FF")
    return F.url_decode(escaped_url)


def without_origin(url: ColumnOrName) -> Column:
    """Return the text after ``scheme://host/``, or after the last ``/`` if there are fewer than 3."""
    return F.element_at(split_literal(url, "/", 4), -1)


def query_as_path(url: ColumnOrName) -> Column:
    """Replace every ``?`` with ``/`` so that a query string terminates a path segment."""
    return F.replace(url, F.lit("?"), F.lit("/"))


def first_segment(path: ColumnOrName) -> Column:
    """Return the text before the first ``/``, which may be empty."""
    return F.substring_index(path, "/", 1)
