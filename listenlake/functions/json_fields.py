"""Strict JSON message parsing, where an invalid field does not affect the other fields.

This relies on ``spark.sql.json.enablePartialResults``, which is enabled by default.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from listenlake.functions.times import to_utc

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_end_mark"
_ISO_8601_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:[.,][0-9]+)?)?"
    r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)\z"
)


class JsonType(NamedTuple):
    """The Spark type used to parse a field, and the function that decodes the parsed value."""

    parsed_as: str
    decode: Callable[[Column], Column] = lambda parsed: parsed


def parse_json_struct(text: Column, fields: Mapping[str, JsonType]) -> Column:
    """Parse top-level fields into a struct; null unless ``text`` is exactly one JSON object.

    Spark stops reading after the first value and ignores trailing content. To detect this, the
    text is parsed as the first element of an array and accepted only if the next element is a
    sentinel. The sentinel is the text's own hash, which the text itself cannot contain.
    """
    sentinel = F.xxhash64(text)
    fields_ddl = "".join(
        f"`{name}`: {json_type.parsed_as}, " for name, json_type in fields.items()
    )
    wrapped = F.concat(
        F.lit("["),
        text,
        F.lit(f',{{"{_SENTINEL_FIELD}":'),
        sentinel.cast("string"),
        F.lit("}]"),
    )
    parsed = F.from_json(
        wrapped,
        f"array<struct<{fields_ddl}{_SENTINEL_FIELD}: bigint>>",
        _STRICT_JSON_OPTIONS,
    )
    validated = F.filter(
        F.array(parsed), lambda values: F.get(values, 1)[_SENTINEL_FIELD] == sentinel
    )
    return F.get(F.get(validated, 0), 0)


def parse_json_map(text: Column) -> Column:
    """Parse top-level fields into a variant map; null unless ``text`` is exactly one object."""
    fields = F.try_parse_json(text).try_cast("map<string, variant>")
    return F.when(parse_json_struct(text, {}).isNotNull(), fields)


def get_json_type(variant: Column) -> Column:
    """Return the JSON type: integer (up to 64 bits), number, string, boolean, object, array or null."""
    type_name = F.lower(F.regexp_extract(F.schema_of_variant(variant), r"\A[A-Z]+", 0))
    return (
        F.when(type_name == "bigint", "integer")
        .when(type_name.isin("decimal", "double"), "number")
        .when(type_name != "void", type_name)
        .otherwise("null")
    )


def _extract_string(variant: Column) -> Column:
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))


def _extract_number_or_string(variant: Column) -> Column:
    type_name = F.schema_of_variant(variant)
    return F.when(type_name.rlike(r"\A(STRING|BIGINT|DECIMAL)"), variant.cast("string"))


def _parse_utc_timestamp(text: Column) -> Column:
    # Spark casts the common format directly, so only rare formats incur the normalization cost.
    with_seconds = F.regexp_replace(text, r"(?<=T[0-9]{2}:[0-9]{2})(?!:)", ":00")
    candidates = (text, F.translate(with_seconds, ",", "."))
    instant = F.coalesce(
        *[candidate.try_cast("timestamp_ltz") for candidate in candidates]
    )
    return F.when(text.rlike(_ISO_8601_PATTERN), to_utc(instant))


# JSON integers within the type's range. Anything else, including ``12.0`` and ``"12"``, is null.
LONG, INT = JsonType("bigint"), JsonType("int")

# A JSON string. Uses variant because a Spark string would accept other types as raw JSON text.
STRING = JsonType("variant", _extract_string)

# A number or string as text, for fields that producers send as either. Numbers with an exponent or
# over 38 digits become null: the parser loses their original form (``2e2`` would be ``200.0``).
NUMBER_TEXT = JsonType("variant", _extract_number_or_string)

# An ISO 8601 string with ``Z`` or an offset, decoded to TIMESTAMP_NTZ in UTC.
TIMESTAMP = JsonType("string", _parse_utc_timestamp)
