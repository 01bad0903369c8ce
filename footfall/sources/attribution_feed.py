"""Parse landed app attribution CSV lines from the traffic and revenue feeds, which share keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.numbers import MONEY_TYPE
from footfall.functions.parsing import parse_date, parse_integer, parse_money

APP_COLUMNS = ("app", "sandbox")
TRACKER_COLUMNS = (
    "tracker_token",
    "network",
    "campaign",
    "adgroup",
    "creative",
    "region",
    "os_name",
)

# The measure columns that follow the date and tracker columns in each feed, with their parsers.
FEEDS = {
    "traffic": {
        "clicks": parse_integer,
        "installs": parse_integer,
        "sessions": parse_integer,
    },
    "revenue": {"revenue_events": parse_integer, "revenue": parse_money},
}
MEASURES = tuple(name for measures in FEEDS.values() for name in measures)

APP_DAY_SCHEMA = "app string, sandbox boolean, date date"
TYPED_VALUES_SCHEMA = f"""
    date date, {", ".join(f"{name} string" for name in TRACKER_COLUMNS)},
    clicks bigint, installs bigint, sessions bigint, revenue_events bigint, revenue {MONEY_TYPE}
"""
# Output schema of `select_valid_lines`.
TYPED_LINE_SCHEMA = (
    f"line_id bigint, app string, sandbox boolean, feed string, {TYPED_VALUES_SCHEMA}"
)

CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "misshapen"}
# The CSV reader fails the whole job if a line exceeds its 20,480-column limit, so detect such lines
# before parsing. Commas inside quoted fields do not count as delimiters.
_QUOTED_FIELD_PATTERN = r'(?<![^,])"[^"]*+(?:""[^"]*+)*+"(?![^,])'
_HAS_TOO_MANY_FIELDS = f"""
    octet_length(csv_line) >= 20480
    AND regexp_count(regexp_replace(csv_line, '{_QUOTED_FIELD_PATTERN}', ''), ',') >= 20480
"""


def build_app_filter(app: str | None, sandbox: bool | None) -> Column:
    """Build a filter on the app and its live or sandbox traffic. None matches any value."""
    predicate = F.lit(True)
    for column, value in zip(APP_COLUMNS, (app, sandbox)):
        if value is not None:
            predicate &= F.col(column) == value
    return predicate


def _parse_feed_fields(feed: str) -> Column:
    """Parse a CSV line using the schema of `feed`. Lines from other feeds yield null."""
    schema = ", ".join(
        f"{name} string"
        for name in ("date", *TRACKER_COLUMNS, *FEEDS[feed], "misshapen")
    )
    line = F.when(
        (F.col("feed") == feed) & ~F.expr(_HAS_TOO_MANY_FIELDS), F.col("csv_line")
    )
    return F.from_csv(line, schema, CSV_OPTIONS).alias(f"{feed}_fields")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into typed columns and a `defect` column, which is null for valid lines.

    An unparseable measure becomes null and does not invalidate the line.
    """
    # Use a generator expression so each line is parsed once, regardless of downstream filters.
    fields_df = lines_df.select(
        "*", F.inline(F.array(F.struct(*map(_parse_feed_fields, FEEDS))))
    )

    def coalesce_across_feeds(name: str) -> Column:
        return F.expr(
            f"coalesce({', '.join(f'{feed}_fields.{name}' for feed in FEEDS)})"
        )

    parsed_date = parse_date(coalesce_across_feeds("date"))
    defect = (
        F.when(~F.col("feed").isin(*FEEDS), "unknown feed")
        .when(F.expr("coalesce(csv_line, '') = ''"), "empty line")
        .when(
            coalesce_across_feeds("misshapen").isNotNull()
            | F.expr(_HAS_TOO_MANY_FIELDS),
            "wrong field count",
        )
        .when(parsed_date.isNull(), "not a date")
    )
    return fields_df.select(
        *lines_df.columns,
        defect.alias("defect"),
        parsed_date.alias("date"),
        *(coalesce_across_feeds(name).alias(name) for name in TRACKER_COLUMNS),
        *(
            parse(f"{feed}_fields.{name}").alias(name)
            for feed, measures in FEEDS.items()
            for name, parse in measures.items()
        ),
    )


def select_valid_lines(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid rows from `parse_lines`, with their typed columns and any `extra_columns`."""
    columns = (
        "line_id",
        *APP_COLUMNS,
        "feed",
        "date",
        *TRACKER_COLUMNS,
        *MEASURES,
        *extra_columns,
    )
    return parsed_df.filter("defect IS NULL").selectExpr(*columns)


def select_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid rows from `parse_lines`, with their raw CSV line and rejection reason."""
    columns = ("line_id", *APP_COLUMNS, "feed", "landed_at", "csv_line", "defect")
    return parsed_df.filter("defect IS NOT NULL").selectExpr(*columns)
