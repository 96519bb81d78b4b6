"""Build, validate and publish the star schema for the listening fact table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.functions.times import is_weekend, month_start, week_start
from listenlake.operators.calendar import date_range
from listenlake.session import run_concurrently
from listenlake.sources.warehouse import Partitions, Warehouse
from listenlake.sources.workspace import materialize

FACT_TABLE = "fact_listening"
DIMENSION_KEYS = {
    "dim_song": "song_id",
    "dim_user": "user_id",
    "dim_artist": "artist_id",
    "dim_date": "event_date",
}


class IntegrityError(RuntimeError):
    """The star schema failed its integrity checks, so no table was published."""


def add_placeholder_rows(
    dimension: DataFrame, referencing_rows: DataFrame, key: str
) -> DataFrame:
    """Add a row with null attributes for each referenced key missing from the dimension."""
    existing_rows = dimension.filter(F.col(key).isNotNull())
    missing_keys = (
        referencing_rows.select(key)
        .dropna()
        .distinct()
        .join(existing_rows, key, "left_anti")
    )
    return existing_rows.withColumn("is_placeholder", F.lit(False)).unionByName(
        missing_keys.withColumn("is_placeholder", F.lit(True)), allowMissingColumns=True
    )


def build_date_dimension(fact: DataFrame) -> DataFrame:
    """Return one row per day from the fact table's first date through its last."""
    return date_range(fact, "event_date").withColumns(
        {
            "day_of_week": F.weekday("event_date") + 1,
            "is_weekend": is_weekend("event_date"),
            "week_start": week_start("event_date"),
            "month_start": month_start("event_date"),
            "is_placeholder": F.lit(False),
        }
    )


def audit_star(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's total, placeholder and unused rows, and invalid and unresolved keys.

    All four foreign keys are checked in one scan of the fact table, which is reduced to its
    distinct keys before the shuffle.
    """

    def get_key_columns(table: str):
        key = F.col(DIMENSION_KEYS[table])
        numeric_key = F.unix_date(key) if table == "dim_date" else key
        return [F.lit(table).alias("table_name"), numeric_key.cast("long").alias("key")]

    fact = tables[FACT_TABLE]
    key_dfs = [
        fact.select(
            F.inline(
                F.array(*[F.struct(*get_key_columns(name)) for name in DIMENSION_KEYS])
            ),
            F.lit(True).alias("use"),
        ).filter(F.col("key").isNotNull()),
        *[
            tables[name].select(*get_key_columns(name), "is_placeholder")
            for name in DIMENSION_KEYS
        ],
        # These dummy rows keep empty dimensions in the result without affecting the counts.
        fact.sparkSession.range(0, 1, 1, 1).select(
            F.explode(F.lit(list(DIMENSION_KEYS))).alias("table_name")
        ),
    ]
    row_count = F.col("rows")
    is_referenced = F.col("uses") > 0
    dimension_metrics = (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), key_dfs)
        .groupBy("table_name", "key")
        .agg(
            F.count("is_placeholder").alias("rows"),
            F.count_if("is_placeholder").alias("placeholders"),
            F.count("use").alias("uses"),
        )
        .groupBy("table_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum("placeholders").alias("placeholder_rows"),
            F.sum(F.when(~is_referenced, row_count)).alias("unused_rows"),
            F.count_if(row_count > F.col("key").isNotNull().cast("int")).alias(
                "bad_keys"
            ),
            F.count_if(is_referenced & (row_count == 0)).alias("unresolved_keys"),
        )
    )
    fact_metrics = fact.agg(
        F.lit(FACT_TABLE).alias("table_name"), F.count("*").alias("row_count")
    )
    return fact_metrics.unionByName(dimension_metrics, allowMissingColumns=True).fillna(
        0
    )


def validate_star(tables: Mapping[str, DataFrame]) -> None:
    """Raise unless dimension keys are unique and non-null, and every non-null fact key resolves."""
    violations = (
        audit_star(tables).filter("bad_keys > 0 OR unresolved_keys > 0").collect()
    )
    if violations:
        raise IntegrityError(
            "; ".join(
                f"{row.table_name} has {row.bad_keys} null or repeated keys "
                f"and lacks {row.unresolved_keys} that the fact uses"
                for row in violations
            )
        )


def publish_star_schema(
    fact: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    users: DataFrame,
    warehouse: Warehouse,
    partitions: Partitions | None = None,
) -> None:
    """Add placeholder dimension rows, validate the star schema, then replace its five tables.

    ``fact`` is scanned several times, so it should be materialized. If ``partitions`` is given, a
    Parquet warehouse copies only the date partitions that have changed.
    """
    spark = fact.sparkSession
    dimension_dfs = {
        "dim_song": add_placeholder_rows(songs, fact, "song_id"),
        "dim_user": add_placeholder_rows(users, fact, "user_id"),
        # Placeholder songs have no artist, so catalog songs determine which artists are needed.
        "dim_artist": add_placeholder_rows(
            artists, songs.dropna(subset=["song_id"]), "artist_id"
        ),
        "dim_date": build_date_dimension(fact),
    }
    materialized = run_concurrently(
        spark, lambda name: materialize(dimension_dfs[name], name), dimension_dfs
    )
    dimensions = dict(zip(dimension_dfs, materialized))
    validate_star({**dimensions, FACT_TABLE: fact})
    # Publish the fact table last so readers never see a foreign key missing from its dimension.
    run_concurrently(
        spark, lambda name: warehouse.replace(dimensions[name], name), dimensions
    )
    warehouse.replace(fact, FACT_TABLE, partitions)


def read_star(spark: SparkSession, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the five published tables, keyed by name."""
    names = (FACT_TABLE, *DIMENSION_KEYS)
    return dict(
        zip(
            names,
            run_concurrently(spark, lambda name: warehouse.read(spark, name), names),
        )
    )
