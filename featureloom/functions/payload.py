"""Typed access to JSON payloads.

Parse the JSON once into its own column with ``parse_payload``, then extract fields from it.
Keys are case-sensitive; missing keys and JSON nulls return null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from featureloom.functions.columns import ColumnOrName, as_column

NO_PROMO = "NO_PROMO"

_STRING_OR_NUMBER_PATTERN = r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][0-9.eE+-]*)'


def parse_payload(raw_json: ColumnOrName) -> Column:
    """Parse exactly one well-formed JSON object into a variant; return null for any other input.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    input is parsed as the first element of an array whose second element must match a sentinel.
    The sentinel is a hash of the input, so the input cannot spoof it.
    """
    raw_json = as_column(raw_json)
    sentinel = F.xxhash64(raw_json)
    wrapped = F.concat(
        F.lit("["), raw_json, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    parsed = F.try_parse_json(
        F.when(F.ltrim(raw_json, F.lit(" \t\r\n")).startswith("{"), wrapped)
    )
    # Subexpression elimination reuses the parse only if neither use is in a conditional branch.
    index = F.when(F.try_variant_get(parsed, "$[1]", "long") == sentinel, 0)
    return F.get(F.array(extract_variant(parsed, "$[0]")), index)


def extract_variant(payload: ColumnOrName, path: str) -> Column:
    """Extract the value at a JSON path such as ``$.items[0]`` as a variant."""
    return F.try_variant_get(payload, path, "variant")


def extract_text(payload: ColumnOrName, path: str) -> Column:
    """Extract a value as an unescaped, untrimmed string; objects and arrays return JSON text."""
    return F.try_variant_get(payload, path, "string")


def extract_raw_text(raw_json: ColumnOrName, path: str) -> Column:
    """Apply ``extract_text`` to a well-formed JSON string, preserving number formatting."""
    return extract_text(
        F.try_parse_json(
            F.regexp_replace(raw_json, _STRING_OR_NUMBER_PATTERN, '"$1$2"')
        ),
        path,
    )


def preserve_number_format(value: Column, raw_json: ColumnOrName, path: str) -> Column:
    """Re-extract a possibly numeric ``extract_text`` result, since variants render 1.50 as 1.5."""
    return F.when(
        value.rlike(r"\A-?[0-9]"), extract_raw_text(raw_json, path)
    ).otherwise(value)


def extract_array(payload: ColumnOrName, path: str) -> Column:
    """Extract the array at ``path``, or null if the value is not an array."""
    return F.try_variant_get(payload, path, "array<variant>")


def extract_int(payload: ColumnOrName, path: str) -> Column:
    """Extract a quoted or unquoted 32-bit integer literal, or null for any other value."""
    # Check the type as well as the text, since a variant renders the number 2.0 as "2".
    is_int_or_string = F.schema_of_variant(extract_variant(payload, path)).isin(
        "BIGINT", "STRING"
    )
    return F.when(is_int_or_string, parse_int(extract_text(payload, path)))


def parse_int(text: Column) -> Column:
    """Parse digits with an optional minus sign as a 32-bit integer, or return null if invalid."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("int"))


def promo_code(
    payload: ColumnOrName,
    default: str | None = None,
    raw_json: ColumnOrName = "metadata",
) -> Column:
    """Extract a transaction's promo code as written in ``raw_json``, or ``default`` if missing."""
    code = preserve_number_format(extract_text(payload, "$.promo"), raw_json, "$.promo")
    return code if default is None else F.coalesce(code, F.lit(default))


def extract_basket_items(payload: ColumnOrName) -> Column:
    """Extract a transaction's ``items``, or null if the field is missing or not an array."""
    return extract_array(payload, "$.items")
