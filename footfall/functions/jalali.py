"""Solar Hijri (Jalali) calendar conversions using integer arithmetic on the 33-year leap cycle.

Days are numbered so that year y starts on day floor((12053 * y + 21) / 33). Months 1 to 6 have 31
days, months 7 to 11 have 30, and month 12 has the remaining days of the year.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions import ColumnOrName, as_column

_CYCLE_YEARS = 33
_CYCLE_DAYS = 12053
# Day number of 1970-01-01, chosen so that year 1400 starts on 2021-03-21.
_UNIX_EPOCH_DAY_NUMBER = 492633
_LONG_MONTHS = 6

# Persian digits followed by Arabic-Indic digits.
_EASTERN_DIGITS = "۰۱۲۳۴۵۶۷۸۹" "٠١٢٣٤٥٦٧٨٩"
_DATE_TEXT_PATTERN = r"\A(1[34]\d\d)\D(\d\d?)\D(\d\d?)\z"


def _day_number(day: ColumnOrName) -> Column:
    return F.unix_date(day).cast("bigint") + _UNIX_EPOCH_DAY_NUMBER


def _year_start(year: Column) -> Column:
    return F.floor((year.cast("bigint") * _CYCLE_DAYS + 21) / _CYCLE_YEARS)


def _days_before_month(month: Column) -> Column:
    return (month - 1) * 30 + F.least(month - 1, F.lit(_LONG_MONTHS))


def _days_into_year(day: ColumnOrName) -> Column:
    return (_day_number(day) - _year_start(jalali_year(day))).cast("int")


def jalali_year(day: ColumnOrName) -> Column:
    """Return the Jalali year of a date."""
    return F.floor((_day_number(day) * _CYCLE_YEARS + 11) / _CYCLE_DAYS).cast("int")


def jalali_month(day: ColumnOrName) -> Column:
    """Return the Jalali month of a date, from 1 to 12."""
    elapsed_days = _days_into_year(day)
    return (
        F.greatest(elapsed_days / 31, (elapsed_days - _LONG_MONTHS) / 30).cast("int")
        + 1
    )


def jalali_day(day: ColumnOrName) -> Column:
    """Return the 1-based day of the Jalali month."""
    elapsed_days = _days_into_year(day)
    in_long_month = elapsed_days < _LONG_MONTHS * 31
    return (
        F.when(in_long_month, elapsed_days % 31).otherwise(
            (elapsed_days - _LONG_MONTHS) % 30
        )
        + 1
    )


def jalali_month_start(day: ColumnOrName) -> Column:
    """Return the Gregorian date on which the date's Jalali month starts."""
    return F.date_sub(day, jalali_day(day) - 1)


def from_jalali(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName) -> Column:
    """Convert a Jalali date to a Gregorian date, or null if the date is invalid."""
    year = as_column(year)
    month = as_column(month)
    day = as_column(day)
    day_number = _year_start(year) + _days_before_month(month) + day - 1
    is_valid = (
        year.between(1, 9000)
        & month.between(1, 12)
        & day.between(1, F.when(month <= _LONG_MONTHS, 31).otherwise(30))
        & (day_number < _year_start(year + 1))
    )
    return F.when(
        is_valid,
        F.date_from_unix_date((day_number - _UNIX_EPOCH_DAY_NUMBER).cast("int")),
    )


def parse_jalali_parts(text: ColumnOrName) -> dict[str, Column]:
    """Parse a user-entered date into year (1300 to 1499), month and day, or nulls if malformed.

    The separator can be any single non-digit, and digits can be ASCII, Persian or Arabic-Indic.
    """
    normalized_text = F.translate(text, _EASTERN_DIGITS, "0123456789" * 2)
    matched_text = F.when(normalized_text.rlike(_DATE_TEXT_PATTERN), normalized_text)
    return {
        name: F.regexp_extract(matched_text, _DATE_TEXT_PATTERN, group).cast("int")
        for group, name in enumerate(
            ("jalali_year", "jalali_month", "jalali_day"), start=1
        )
    }
