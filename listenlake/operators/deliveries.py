"""CSV deliveries that arrive as lines, each file with a header of its own.

The input has ``file_name``, ``line_no``, ``entity`` and ``line_text``; line 1 is the header.
Headers are joined to their lines, so any number of files of any size take one job. Empty lines
and files without a header are skipped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from listenlake.functions.columns import concat_true_flags, pushdown_barrier
from listenlake.functions.csv_fields import (
    TYPE_PROMOTION_ORDER,
    get_field_by_name,
    infer_type_index,
    split_fields,
)
from listenlake.functions.numbers import parse_integer
from listenlake.operators.entities import USER, Entity
from listenlake.operators.joins import lookup
from listenlake.operators.ranking import keep_first
from listenlake.sources.workspace import materialize

LINEAGE_COLUMNS = ("file_name", "line_no")


def _parse_headers(lines: DataFrame, entity: Entity | None = None) -> DataFrame:
    first = lines.filter((F.col("line_no") == 1) & (F.col("line_text") != ""))
    if entity is not None:
        first = first.filter(F.col("entity") == entity.plural)
    return first.select("file_name", split_fields("line_text").alias("header"))


def parse_lines(lines: DataFrame, entity: Entity | None = None) -> DataFrame:
    """Each data line with its ``fields``, its file's ``header`` and whether it is ``ragged``."""
    data = lines.filter((F.col("line_no") != 1) & (F.col("line_text") != ""))
    # Once stored, the headers have a known size. If it is small, no line is shuffled.
    headers = materialize(_parse_headers(lines, entity), "headers")
    return (
        lookup(data, headers, "file_name", "inner")
        .select(
            *LINEAGE_COLUMNS,
            "line_text",
            "header",
            pushdown_barrier(split_fields("line_text")).alias("fields"),
        )
        .withColumn("ragged", F.size("fields") != F.size("header"))
    )


def _field(name: str) -> Column:
    return get_field_by_name("header", "fields", name)


def _typed_field(column: StructField) -> Column:
    if isinstance(column.dataType, IntegralType):
        return parse_integer(_field(column.name), column.dataType.simpleString())
    return _field(column.name)


def infer_schemas(lines: DataFrame) -> DataFrame:
    """One row per file and column with the narrowest type that fits all its whole lines."""
    observed = (
        parse_lines(lines)
        .filter(~F.col("ragged"))
        .select("file_name", F.posexplode("fields").alias("index", "field"))
        .groupBy("file_name", "index")
        .agg(
            F.max(infer_type_index(F.col("field"))).alias("widest"),
            F.count("field").alias("filled_fields"),
            F.count_if(F.col("field").isNull()).alias("null_fields"),
        )
    )
    columns = _parse_headers(lines).select(
        "file_name", F.posexplode("header").alias("index", "column_name")
    )
    inferred = F.coalesce(
        F.get(F.lit(list(TYPE_PROMOTION_ORDER)), "widest"), F.lit("string")
    )
    return columns.join(observed, ["file_name", "index"], "left").select(
        "file_name",
        (F.col("index") + 1).alias("position"),
        "column_name",
        inferred.alias("inferred_type"),
        *[F.zeroifnull(name).alias(name) for name in ("filled_fields", "null_fields")],
    )


def parse_user_lines(lines: DataFrame) -> DataFrame:
    """All user lines in one schema; values under other headers go to ``extras``."""

    def extra(column: Column, value: Column) -> Column:
        name = F.coalesce(column, F.lit(""))
        return F.when(
            ~name.isin(USER.key, *USER.attributes), F.concat(name, F.lit("="), value)
        )

    under_a_header = F.slice("fields", 1, F.size("header"))
    return parse_lines(lines, USER).select(
        *LINEAGE_COLUMNS,
        parse_integer(_field("user_id"), "bigint").alias("user_id"),
        _field("name").alias("name"),
        parse_integer(_field("age")).alias("age"),
        _field("country").alias("country"),
        F.array_compact(F.zip_with("header", under_a_header, extra)).alias("extras"),
        "ragged",
    )


def validate_lines(lines: DataFrame, entity: Entity) -> DataFrame:
    """The entity's lines with standardized values and a ``reason``, null for accepted ones."""
    declared = StructType.fromDDL(entity.schema)
    values = [
        _typed_field(declared[name]).alias(name)
        for name in (entity.key, *entity.attributes)
    ]
    rows = entity.standardize(
        parse_lines(lines, entity).select(
            *values, *LINEAGE_COLUMNS, "line_text", "ragged"
        )
    )
    faults = F.concat_ws(
        ",",
        F.nullif(
            concat_true_flags({f"no_{entity.key}": F.col(entity.key).isNull()}),
            F.lit(""),
        ),
        F.nullif(entity.reject_reasons(rows), F.lit("")),
    )
    reason = F.when(F.col("ragged"), "ragged").when(faults != "", faults)
    return rows.withColumn("reason", reason).drop("ragged")


def get_accepted_lines(judged: DataFrame) -> DataFrame:
    """The records of the judged lines that were not rejected, with their file and line number."""
    return judged.filter(F.col("reason").isNull()).drop("line_text", "reason")


def get_rejected_lines(judged: DataFrame) -> DataFrame:
    """The other judged lines as they were delivered, with their ``reason``."""
    return judged.filter(F.col("reason").isNotNull()).select(
        *LINEAGE_COLUMNS, "line_text", "reason"
    )


def latest_deliveries(rows: DataFrame, entity: Entity) -> DataFrame:
    """Each record as its latest file delivered it, from the last such line."""
    return keep_first(rows, [entity.key], entity.attributes, newest=LINEAGE_COLUMNS)


def summarize_delivery_outcomes(judged: DataFrame) -> DataFrame:
    """Per file and ``outcome``, accepted or a reason, the judged lines and the first of them."""
    outcome = F.coalesce("reason", F.lit("accepted")).alias("outcome")
    return judged.groupBy("file_name", outcome).agg(
        F.count("*").alias("lines"), F.min("line_no").alias("first_line_no")
    )
