"""Parse the tracker payload of add-to-cart hits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.parsing import parse_digits, parse_json_object
from footfall.functions.text import split_literal
from footfall.operators.shaping import with_parsed

CART_FIELDS = ("page_url", "referrer_url", "account_id", "cart_id", "variant_id")

# Output column name -> JSON key.
_URL_KEYS = {"page_url": "page-path", "referrer_url": "referrer-path"}
_ID_KEYS = {"account_id": "user-id", "cart_id": "cart-id", "variant_id": "variant-id"}

# Field order in the legacy delimited payload.
_DELIMITED_FIELDS = ("page_url", "referrer_url", "account_id", "variant_id", "cart_id")


def expand_json_payload(df: DataFrame) -> DataFrame:
    """Parse `payload` into the `CART_FIELDS` columns, dropping rows where it is not a JSON object.

    The tracker writes an unknown id as zero or an empty string; both become null.
    """
    schema = ", ".join(
        f"`{key}` string" for key in (*_URL_KEYS.values(), *_ID_KEYS.values())
    )
    non_null = df.filter("payload IS NOT NULL")
    parsed = with_parsed(non_null, "cart", parse_json_object("payload", schema))
    urls = {name: F.col(f"cart.`{key}`") for name, key in _URL_KEYS.items()}
    ids = {
        name: F.nullifzero(parse_digits(f"cart.`{key}`"))
        for name, key in _ID_KEYS.items()
    }
    return parsed.withColumns(urls | ids).drop("payload", "cart")


def expand_delimited_payload(df: DataFrame) -> DataFrame:
    """Parse a legacy ``;``-delimited `payload` into the `CART_FIELDS` columns, dropping other rows."""
    delimited = df.filter("contains(payload, ';') AND NOT startswith(payload, '{')")
    parts = split_literal("payload", ";")
    fields = {name: F.get(parts, index) for index, name in enumerate(_DELIMITED_FIELDS)}
    ids = {name: parse_digits(fields[name]) for name in _ID_KEYS}
    return delimited.withColumns(fields | ids).drop("payload")
