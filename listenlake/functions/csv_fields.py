"""Parse fields from CSV lines whose field count and column order vary by row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from listenlake.functions.columns import ColumnOrName

# Column types from narrowest to widest; each can represent all values of the preceding types.
TYPE_PROMOTION_ORDER = ("int", "bigint", "double", "string")

_FIELD_PATTERN = r'(?s)("(?:[^"\\]++|\\.)*+"|[^,]*+),'
_QUOTING_PATTERN = r'\A"|"\z|\\(["\\])'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = (
    r"\A *+(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN) *+\z"
)


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into an array of unquoted, untrimmed fields. Empty fields become null."""

    def parse_field(field: Column) -> Column:
        unquoted = F.regexp_replace(field, _QUOTING_PATTERN, "$1")
        return (
            F.when(field.isin("", '""'), None)
            .when(field.startswith('"'), unquoted)
            .otherwise(field)
        )

    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    raw_fields = F.when(F.contains(line, F.lit('"')), regex_fields).otherwise(
        F.split(line, ",")
    )
    return F.transform(raw_fields, parse_field)


def get_field_by_name(header: ColumnOrName, fields: ColumnOrName, name: str) -> Column:
    """Return the field for column ``name``, or null if it is missing from the header or line."""
    return F.get(fields, F.array_position(header, name).cast("int") - 1)


def infer_type_index(field: Column) -> Column:
    """Return the narrowest matching type's index in ``TYPE_PROMOTION_ORDER``; null stays null."""
    digits = F.when(field.rlike(_INTEGER_PATTERN), field)
    return (
        F.when(
            digits.try_cast("bigint").between(-(2**31), 2**31 - 1),
            TYPE_PROMOTION_ORDER.index("int"),
        )
        .when(
            digits.try_cast("bigint").isNotNull(), TYPE_PROMOTION_ORDER.index("bigint")
        )
        .when(field.rlike(_DECIMAL_PATTERN), TYPE_PROMOTION_ORDER.index("double"))
        .when(field.isNotNull(), TYPE_PROMOTION_ORDER.index("string"))
    )
