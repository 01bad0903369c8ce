"""Parse landed pages of remote analytics reports: nested JSON with headers and positional values."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import is_one_of
from footfall.functions.parsing import (
    parse_compact_date,
    parse_json_object,
    parse_number,
    parse_whole_number,
)
from footfall.operators.joins import join_skewed
from footfall.operators.ranking import top_per_group
from footfall.operators.shaping import with_parsed
from footfall.session import staged

REQUEST_KEYS = ("report_name", "view_name", "report_date")
FETCH_KEYS = (*REQUEST_KEYS, "fetched_at")

_REPORT_SCHEMA = """
    columnHeader struct<
        dimensions array<string>,
        metricHeader struct<metricHeaderEntries array<struct<name string>>>>,
    data struct<
        rows array<struct<dimensions array<string>, metrics array<struct<`values` array<string>>>>>>
"""
# Minimal schema for counting a report's rows and detecting a next page without parsing any values.
_REPORT_OUTLINE_SCHEMA = (
    "data struct<rows array<struct<unread string>>>, nextPageToken string"
)

# The position of each header's value within a row. For duplicate header names, the last is used.
_HEADERS_EXPR = """
    concat(
        transform(
            coalesce(report.columnHeader.dimensions, array()),
            (name, position) -> named_struct('name', name, 'is_metric', false, 'at', position)),
        transform(
            coalesce(report.columnHeader.metricHeader.metricHeaderEntries.name, array()),
            (name, position) -> named_struct('name', name, 'is_metric', true, 'at', position)))
"""
_DEDUPLICATED_HEADERS_EXPR = """
    filter(
        headers,
        (header, position) -> NOT exists(
            slice(headers, position + 2, size(headers)), later -> later.name <=> header.name))
"""


@dataclass(frozen=True)
class Field:
    """A report field, identified by its header name, with an optional parser for its text."""

    header: str
    parse: Callable[[Column], Column] | None = None
    is_metric: bool = False


def count_field(header: str) -> Field:
    """Define a metric field that must be an integer."""
    return Field(header, parse_whole_number, is_metric=True)


def number_field(header: str) -> Field:
    """Define a metric field that may be fractional."""
    return Field(header, parse_number, is_metric=True)


REPORT_DATE_FIELD = Field("ga:date", parse_compact_date)


def _extract_reports() -> Column:
    """Extract a page's reports as strings, so a malformed later one cannot affect the first."""
    return parse_json_object("body", "reports array<string>")["reports"]


def extract_first_report_rows() -> Column:
    """Extract the rows of a page's first report as strings, or null if `body` has no such array."""
    return F.from_json(F.get(_extract_reports(), 0), "data struct<rows array<string>>")[
        "data"
    ]["rows"]


def _with_headers(pages: DataFrame) -> DataFrame:
    """Return the parseable pages with the `headers` and `rows` of their first report."""
    first_report = F.from_json(F.get(_extract_reports(), 0), _REPORT_SCHEMA)
    return (
        with_parsed(pages, "report", first_report)
        .selectExpr(
            "page_id",
            *FETCH_KEYS,
            f"{_HEADERS_EXPR} AS headers",
            "report.data.rows AS rows",
        )
        .withColumn("headers", F.expr(_DEDUPLICATED_HEADERS_EXPR))
    )


def _explode_rows(pages: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode `rows`. If several date ranges were requested, use the metrics of the last one."""
    return pages.selectExpr(
        *passthrough_columns, "posexplode(rows) AS (row_no, entry)"
    ).selectExpr(
        *passthrough_columns,
        "row_no",
        "entry.dimensions AS dimensions",
        "try_element_at(entry.metrics, -1).`values` AS metrics",
    )


def _header_value_expr(header: str) -> str:
    return f"get(if({header}.is_metric, metrics, dimensions), {header}.at)"


def flatten_pages(pages: DataFrame) -> DataFrame:
    """Return one row per page, report row and header, with metrics also parsed as numbers."""
    rows = _explode_rows(_with_headers(pages), "page_id", "headers")
    cells = rows.withColumn("header", F.explode("headers")).selectExpr(
        "page_id",
        "row_no",
        "header.name AS field_name",
        "header.is_metric AS is_metric",
        f"{_header_value_expr('header')} AS text_value",
    )
    return cells.withColumn(
        "number_value", F.when(F.col("is_metric"), parse_number("text_value"))
    )


def report_rows(pages: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Return one typed row per report row, with `REQUEST_KEYS` and a column for each of `fields`.

    Headers are resolved once per page, so they can be in any order and rows need no regrouping.
    Fields missing from a page are null.
    """
    header_columns = {
        f"place_of_{name}": F.get("headers", _header_index(field.header))
        for name, field in fields.items()
    }
    rows = _explode_rows(
        _with_headers(pages).withColumns(header_columns), *REQUEST_KEYS, *header_columns
    )
    values = []
    for (name, field), header_column in zip(fields.items(), header_columns):
        text_expr = _header_value_expr(header_column)
        value = F.expr(
            f"if({header_column}.is_metric, {text_expr}, NULL)"
            if field.is_metric
            else text_expr
        )
        values.append((field.parse(value) if field.parse else value).alias(name))
    return rows.select(*REQUEST_KEYS, *values)


def _header_index(header: str) -> Column:
    return (F.array_position("headers.name", header) - 1).cast("int")


def summarize_fetches(pages: DataFrame) -> DataFrame:
    """Aggregate by `FETCH_KEYS` into `pages`, `unreadable_pages`, `report_rows` and `is_complete`.

    A fetch is complete if all its pages are readable, they are numbered from 0 without gaps or
    duplicates, and the last one has no next page token.
    """
    parsed_pages = pages.withColumn("reports", F.explode(F.array(_extract_reports())))
    outline = F.explode(
        F.array(F.from_json(F.get("reports", 0), _REPORT_OUTLINE_SCHEMA))
    )
    page_stats = parsed_pages.withColumn("outline", outline).selectExpr(
        *FETCH_KEYS,
        "page_no",
        "(array_size(reports) > 0) IS TRUE AS is_readable",
        "coalesce(array_size(outline.data.rows), 0) AS report_rows",
        "outline.nextPageToken IS NOT NULL AS has_next",
    )
    return page_stats.groupBy(*FETCH_KEYS).agg(
        F.expr("count(*) AS pages"),
        F.expr("count_if(NOT is_readable) AS unreadable_pages"),
        F.expr("sum(report_rows) AS report_rows"),
        F.expr("""
            bool_and(is_readable) AND NOT max_by(has_next, page_no)
            AND min(page_no) = 0 AND max(page_no) = count(*) - 1
            AND count(DISTINCT page_no) = count(*)
            """).alias("is_complete"),
    )


def get_latest_complete_fetches(fetches: DataFrame) -> DataFrame:
    """Return the `FETCH_KEYS` of the latest complete, non-empty fetch for each request."""
    valid_fetches = fetches.filter("is_complete AND report_rows > 0")
    return top_per_group(valid_fetches, REQUEST_KEYS, [F.desc("fetched_at")], 1).select(
        *FETCH_KEYS
    )


def get_latest_complete_pages(pages: DataFrame) -> DataFrame:
    """Return the pages of the fetches selected by `get_latest_complete_fetches`.

    A failed download never replaces an earlier good one. The fetches are staged first so that
    Spark knows their size and can avoid shuffling the page bodies.
    """
    latest_fetches = staged(
        get_latest_complete_fetches(summarize_fetches(pages)), "current-fetches"
    )
    return join_skewed(pages, latest_fetches, FETCH_KEYS, "left_semi")


def filter_to_matching_requests(pages: DataFrame, other_pages: DataFrame) -> DataFrame:
    """Semi-join `pages` to `other_pages` on `REQUEST_KEYS`, pushing a date filter into the scan."""
    requests = staged(other_pages.select(*REQUEST_KEYS).distinct(), "requests")
    days = [day for (day,) in requests.select("report_date").distinct().collect()]
    return pages.filter(is_one_of("report_date", days)).join(
        requests, list(REQUEST_KEYS), "left_semi"
    )
