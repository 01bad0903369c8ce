"""Strict string parsers that return null for malformed input instead of failing the job.

Spark's casts accept padding, exponents and partial dates, so each parser validates the format first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions import ColumnOrName, as_column
from footfall.functions.numbers import MONEY_TYPE

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _null_unless_matches(text: ColumnOrName, pattern: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)


def parse_digits(text: ColumnOrName) -> Column:
    """Parse unsigned ASCII digits as a bigint, or null on overflow."""
    return _null_unless_matches(text, r"\d+").try_cast("bigint")


def parse_integer(text: ColumnOrName) -> Column:
    """Parse ASCII digits with an optional sign as a bigint."""
    return _null_unless_matches(text, r"[-+]?\d+").try_cast("bigint")


def parse_whole_number(text: ColumnOrName) -> Column:
    """Parse a number whose fractional part is absent or zero, such as ``12`` or ``12.0``."""
    return F.substring_index(
        _null_unless_matches(text, r"-?\d+(\.0+)?"), ".", 1
    ).try_cast("bigint")


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal number as a double. Thousands separators, as in ``1,204``, are rejected."""
    return _null_unless_matches(text, r"-?\d+(\.\d+)?").try_cast("double")


def parse_money(text: ColumnOrName) -> Column:
    """Parse a monetary amount, rounding half up to two decimal places."""
    return _null_unless_matches(text, r"[-+]?(\d+(\.\d*)?|\.\d+)").try_cast(MONEY_TYPE)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date."""
    return _null_unless_matches(text, _DATE_PATTERN).try_cast("date")


def parse_compact_date(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyyMMdd`` date."""
    digits = _null_unless_matches(text, r"(?!0000)\d{8}")
    return F.regexp_replace(digits, "(....)(..)(..)", "$1-$2-$3").try_cast("date")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp as `timestamp_ntz`."""
    return _null_unless_matches(text, _DATE_PATTERN + r" \d\d:\d\d:\d\d").try_cast(
        "timestamp_ntz"
    )


def parse_json_object(text: ColumnOrName, fields_ddl: str) -> Column:
    """Parse JSON with the `fields_ddl` schema, or return null unless the text is exactly one object.

    On its own, `from_json` ignores text after the closing brace and returns a struct of nulls for
    malformed input. To detect both cases, the text is wrapped in an envelope object with a trailing
    sentinel field that is only parsed if everything before it is well formed. Input that extends or
    closes the envelope is rejected because it cannot also parse as a single array element.
    """
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    envelope = F.when(
        is_single_value, F.concat(F.lit('{"body":'), text, F.lit(',"intact":true}'))
    )
    parsed = F.from_json(
        envelope, f"body struct<{fields_ddl}>, intact boolean", _STRICT_JSON_OPTIONS
    )
    return F.get(F.filter(F.array(parsed), lambda value: value["intact"]), 0)["body"]
