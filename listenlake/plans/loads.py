"""CSV ingestion for artists, songs and users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.jobs import deliveries, loads
from listenlake.operators.deliveries import (
    summarize_delivery_outcomes,
    infer_schemas,
    validate_lines,
)
from listenlake.operators.entities import ARTIST, ENTITIES, SONG, USER, Entity
from listenlake.plans import sql_terms as sql
from listenlake.plans.inputs import Inputs, union_with_label
from listenlake.sources import files
from listenlake.sources.tables import read_table
from listenlake.sources.warehouse import ParquetWarehouse
from listenlake.sources.workspace import create_scratch_folder


def _export_csv(
    spark: SparkSession, data_dir: str, entity: Entity, folder: str
) -> loads.CsvSource:
    """Export an entity's raw table to CSV and return the source for its load job."""
    raw_df = read_table(spark, data_dir, entity.raw_table)
    path = f"{folder}/exports/{entity.plural}"
    files.write_csv(raw_df, path)
    # CSV files are splittable across tasks unless a value contains a line break.
    multiline_rows = raw_df.filter(F.concat_ws("", *raw_df.columns).rlike(r"[\r\n]"))
    return loads.CsvSource(path, raw_df.schema, multi_line=not multiline_rows.isEmpty())


def _ingest(spark: SparkSession, data_dir: str, entity: Entity, job) -> DataFrame:
    folder = create_scratch_folder(spark, entity.plural)
    source = _export_csv(spark, data_dir, entity, folder)
    return job(
        spark, source, f"{folder}/stage", ParquetWarehouse(f"{folder}/warehouse")
    )


def ingest_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, clean and load the artist export into a warehouse, with a data quality report."""
    return _ingest(spark, data_dir, ARTIST, loads.ingest_artists)


INGEST_ARTISTS_SQL = f"""
SELECT * FROM ({sql.standardized_artists(sql.ARTIST_EXPORT)})
WHERE artist_id > 0
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY artist_name NULLS LAST, country) = 1
"""


def ingest_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, clean and load the song export into a warehouse, with a data quality report."""
    return _ingest(spark, data_dir, SONG, loads.ingest_songs)


INGEST_SONGS_SQL = f"""
SELECT * FROM ({sql.valid_songs(sql.SONG_EXPORT)})
QUALIFY row_number() OVER (
    PARTITION BY song_id ORDER BY song_title, artist_id, genre NULLS LAST, duration_sec) = 1
"""


def ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, clean and load the user export into a warehouse, with a data quality report."""
    return _ingest(spark, data_dir, USER, loads.ingest_users)


INGEST_USERS_SQL = sql.valid_users(sql.USER_EXPORT)


def clean_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the table that the artist load would publish, without writing any data."""
    return Inputs(spark, data_dir).cleaned(ARTIST)


CLEAN_ARTISTS_SQL = INGEST_ARTISTS_SQL


def clean_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the table that the song load would publish, without writing any data."""
    return Inputs(spark, data_dir).cleaned(SONG)


CLEAN_SONGS_SQL = INGEST_SONGS_SQL


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the table that the user load would publish, without writing any data."""
    return Inputs(spark, data_dir).cleaned(USER)


CLEAN_USERS_SQL = INGEST_USERS_SQL


def run_batch_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three loads, stop and resume after the song transform, and reconcile row counts."""
    folder = create_scratch_folder(spark, "batch-etl")
    sources = {
        entity: _export_csv(spark, data_dir, entity, folder) for entity in ENTITIES
    }
    etl_args = (
        spark,
        sources,
        f"{folder}/stage",
        ParquetWarehouse(f"{folder}/warehouse"),
        "first",
    )
    loads.run_batch_etl(*etl_args, stop_after="songs.transform")
    return loads.run_batch_etl(*etl_args)


RUN_BATCH_ETL_SQL = f"""
SELECT table_name, staged AS staged_rows, staged - accepted AS rejected_rows,
       accepted - loaded AS merged_rows, loaded AS loaded_rows
FROM (
    SELECT 'artists_data' AS table_name, count(*) AS staged,
           count(*) FILTER (artist_id > 0) AS accepted,
           (SELECT count(*) FROM ({INGEST_ARTISTS_SQL})) AS loaded
    FROM raw_artists
    UNION ALL
    SELECT 'songs_data', count(*), (SELECT count(*) FROM ({sql.valid_songs("raw_songs")})),
           (SELECT count(*) FROM ({INGEST_SONGS_SQL}))
    FROM raw_songs
    UNION ALL
    SELECT 'users_data', count(*), count(*) FILTER (age BETWEEN 13 AND 85),
           (SELECT count(*) FROM ({INGEST_USERS_SQL}))
    FROM raw_users)
"""


def read_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the song export from CSV, preserving whitespace and parsing empty strings as null."""
    source = _export_csv(spark, data_dir, SONG, create_scratch_folder(spark, "csv"))
    return files.read_csv(spark, source.path, source.schema, source.multi_line)


READ_CSV_SQL = f"SELECT * FROM {sql.SONG_EXPORT}"


def write_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Parquet snapshot of the raw user export and read it back."""
    raw_df = read_table(spark, data_dir, USER.raw_table)
    return files.write_parquet(
        raw_df, f"{create_scratch_folder(spark, 'snapshot')}/users"
    )


WRITE_PARQUET_SQL = "SELECT * FROM raw_users"

_DELIVERED_LINES = r"""
split AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '(?s)("(?:[^"\\]|\\.)*"|[^,]*),', 1),
        lambda f: nullif(
            if(f[1] = '"', regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g'), f), '')
    ) AS fields
    FROM csv_lines WHERE line_text <> ''),
headers AS (SELECT file_name, entity, fields AS header FROM split WHERE line_no = 1),
lines AS (
    SELECT file_name, line_no, headers.entity, header, fields, len(fields) <> len(header) AS ragged
    FROM split JOIN headers USING (file_name) WHERE line_no <> 1)"""


def _csv_field_sql(name: str) -> str:
    return f"fields[list_position(header, '{name}')]"


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's column types to surface malformed values and schema drift."""
    return infer_schemas(read_table(spark, data_dir, "csv_lines"))


INFER_CSV_SCHEMA_SQL = rf"""
WITH {_DELIVERED_LINES},
cells AS (
    SELECT file_name, generate_subscripts(fields, 1) AS position, unnest(fields) AS field
    FROM lines WHERE NOT ragged),
names AS (
    SELECT file_name, generate_subscripts(header, 1) AS position, unnest(header) AS column_name
    FROM headers)
SELECT file_name, position::INTEGER AS position, column_name,
       CASE WHEN count(field) = 0 THEN 'string'
            WHEN count(try_cast(regexp_extract(field, '^[+-]?\d+$') AS INTEGER)) = count(field)
                THEN 'int'
            WHEN count(try_cast(regexp_extract(field, '^[+-]?\d+$') AS BIGINT)) = count(field)
                THEN 'bigint'
            WHEN bool_and(
                regexp_full_match(field, ' *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN) *'))
                THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(field) AS filled_fields, count(cells.position) - count(field) AS null_fields
FROM names LEFT JOIN cells USING (file_name, position)
GROUP BY file_name, position, column_name
"""


def stage_user_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage user files with differing headers as one table, preserving unknown columns."""
    lines = read_table(spark, data_dir, "csv_lines")
    return deliveries.stage_user_deliveries(
        lines, f"{create_scratch_folder(spark, 'user-lines')}/staged"
    )


STAGE_USER_DELIVERIES_SQL = f"""
WITH {_DELIVERED_LINES}
SELECT file_name, line_no, {sql.parse_integer(_csv_field_sql("user_id"), "BIGINT")} AS user_id,
       {_csv_field_sql("name")} AS name, {sql.parse_integer(_csv_field_sql("age"))} AS age,
       {_csv_field_sql("country")} AS country,
       [coalesce(header[i], '') || '=' || fields[i] FOR i IN range(1, len(header) + 1)
        IF fields[i] IS NOT NULL
           AND coalesce(header[i], '') NOT IN ('user_id', 'name', 'age', 'country')] AS extras,
       ragged
FROM lines WHERE entity = 'users'
"""


def _load_deliveries(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    table = deliveries.DeliveryTable(
        spark, entity, create_scratch_folder(spark, "deliveries")
    )
    table.load("all", read_table(spark, data_dir, "csv_lines"))
    return table.read()


def load_song_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest record per song from delivered files, quarantining invalid lines."""
    return _load_deliveries(spark, data_dir, SONG)


LOAD_SONG_DELIVERIES_SQL = f"""
WITH {_DELIVERED_LINES},
delivered AS (
    SELECT {sql.parse_integer(_csv_field_sql("song_id"), "BIGINT")} AS song_id,
           {_csv_field_sql("song_title")} AS song_title,
           {sql.parse_integer(_csv_field_sql("artist_id"), "BIGINT")} AS artist_id,
           {_csv_field_sql("genre")} AS genre, {_csv_field_sql("duration_sec")} AS duration_sec, file_name, line_no
    FROM lines WHERE entity = 'songs' AND NOT ragged)
SELECT song_id, song_title, artist_id, genre, duration_sec, length_category, file_name, line_no
FROM ({sql.valid_songs("delivered")})
WHERE song_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_name DESC, line_no DESC) = 1
"""


def load_artist_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest record per artist from delivered files, quarantining invalid lines."""
    return _load_deliveries(spark, data_dir, ARTIST)


LOAD_ARTIST_DELIVERIES_SQL = f"""
WITH {_DELIVERED_LINES},
delivered AS (
    SELECT {sql.parse_integer(_csv_field_sql("artist_id"), "BIGINT")} AS artist_id,
           {_csv_field_sql("artist_name")} AS artist_name, {_csv_field_sql("country")} AS country,
           file_name, line_no
    FROM lines WHERE entity = 'artists' AND NOT ragged)
SELECT * FROM ({sql.standardized_artists("delivered")})
WHERE artist_id > 0
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY file_name DESC, line_no DESC) = 1
"""


def load_user_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest cleaned record per user from delivered files."""
    return _load_deliveries(spark, data_dir, USER)


LOAD_USER_DELIVERIES_SQL = f"""
WITH delivered AS (FROM ({STAGE_USER_DELIVERIES_SQL}) WHERE NOT ragged)
SELECT user_id, name, age, country, first_name, last_name, user_segment, file_name, line_no
FROM ({sql.valid_users("delivered")})
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY file_name DESC, line_no DESC) = 1
"""


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the line count and first line number per delivered file and validation outcome."""
    lines = read_table(spark, data_dir, "csv_lines")
    reports = {
        entity.name: summarize_delivery_outcomes(validate_lines(lines, entity))
        for entity in ENTITIES
    }
    return union_with_label("entity", reports)


DELIVERY_REPORT_SQL = f"""
WITH {_DELIVERED_LINES},
delivered AS (
    SELECT entity[:-2] AS kind, file_name, line_no, ragged,
           {sql.parse_integer("fields[list_position(header, kind || '_id')]", "BIGINT")} AS own_id,
           {sql.parse_integer(_csv_field_sql("artist_id"), "BIGINT")} AS artist_id,
           {sql.parse_integer(_csv_field_sql("age"))} AS age, {_csv_field_sql("song_title")} AS song_title,
           {_csv_field_sql("genre")} AS genre, {_csv_field_sql("duration_sec")} AS duration_sec
    FROM lines WHERE entity IN ('artists', 'songs', 'users')),
judged AS (
    SELECT *, concat_ws(',', if(own_id IS NULL, 'no_' || kind || '_id', NULL),
                        if(kind = 'user' OR artist_id > 0, NULL, 'bad_artist_id'),
                        if(kind <> 'song' OR duration_sec > 60, NULL, 'bad_duration'),
                        if(kind <> 'song' OR length(song_title) >= 2, NULL, 'bad_title'),
                        if(kind <> 'user' OR age BETWEEN 13 AND 85, NULL, 'bad_age')) AS faults
    FROM ({sql.standardized_songs("delivered")}))
SELECT kind AS entity, file_name,
       CASE WHEN ragged THEN 'ragged' WHEN faults = '' THEN 'accepted' ELSE faults END AS outcome,
       count(*) AS lines, min(line_no) AS first_line_no
FROM judged GROUP BY ALL
"""
