"""Data quality checks for the raw inputs, cleaned tables and activity feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.functions.measures import ACTIONS
from listenlake.jobs import deliveries
from listenlake.jobs.gate import ActivityQualityGate
from listenlake.operators import quality
from listenlake.operators.entities import ARTIST, ENTITIES, SONG, USER
from listenlake.operators.events import standardize_events, validity_rules
from listenlake.plans import sql_terms as sql
from listenlake.plans.events import CLEAN_ACTIVITY_SQL, STANDARDIZE_EVENTS_SQL
from listenlake.plans.inputs import Inputs, union_with_label
from listenlake.plans.loads import (
    INGEST_ARTISTS_SQL,
    INGEST_SONGS_SQL,
    INGEST_USERS_SQL,
)
from listenlake.reports import feed_health
from listenlake.sources.tables import SCHEMAS
from listenlake.sources.workspace import create_scratch_folder

_PROFILED_TABLES = ("raw_artists", "raw_songs", "raw_users", "user_activity")
_TABLES_WITH_COUNTRY = ("raw_artists", "artist_metadata", "raw_users")


def _columns(schema: str) -> list[list[str]]:
    return [column.split() for column in schema.split(",")]


def _missing_count_sql(column: str, lenient: bool) -> str:
    is_nan = rf"regexp_full_match(lower({column}::VARCHAR), '[\s\x0B]*nan[\s\x0B]*')"
    return f"count(*) FILTER ({column} IS NULL OR {is_nan if lenient else 'false'})"


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in the user export."""
    return quality.missing_counts(Inputs(spark, data_dir).export(USER))


MISSING_COUNTS_SQL = f"""
SELECT {", ".join(f"{_missing_count_sql(c, False)} AS {c}" for c, _ in _columns(SCHEMAS["raw_users"]))}
FROM {sql.USER_EXPORT}
"""


def missing_counts_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in the song export, treating the string "nan" as missing."""
    return quality.missing_counts_lenient(Inputs(spark, data_dir).export(SONG))


MISSING_COUNTS_LENIENT_SQL = f"""
SELECT {", ".join(f"{_missing_count_sql(c, True)} AS {c}" for c, _ in _columns(SCHEMAS["raw_songs"]))}
FROM {sql.SONG_EXPORT}
"""


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in the activity feed."""
    return quality.duplicate_row_count(Inputs(spark, data_dir).activity)


DUPLICATE_ROW_COUNT_SQL = """
SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_activity)) AS duplicate_rows
FROM user_activity
"""


def non_empty_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the cleaned songs table has any rows."""
    return quality.non_empty_check(Inputs(spark, data_dir).songs)


NON_EMPTY_CHECK_SQL = f"SELECT count(*) > 0 AS has_rows FROM ({INGEST_SONGS_SQL})"


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run missing-value, duplicate-row and empty-table checks on the three cleaned tables."""
    inputs = Inputs(spark, data_dir)
    reports = {
        entity.table: quality.quality_report(
            inputs.cleaned(entity), entity.nan_text_is_missing
        )
        for entity in ENTITIES
    }
    return union_with_label("table_name", reports)


def _quality_report_sql(table: str, schema: str, lenient: bool) -> str:
    distinct_count_sql = f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))"
    metrics = [
        ("missing", name, _missing_count_sql(name, lenient))
        for name, _ in _columns(schema)
    ] + [
        ("row_count", "*", "count(*)"),
        ("duplicate_rows", "*", f"count(*) - {distinct_count_sql}"),
        ("is_empty", "*", "(count(*) = 0)::BIGINT"),
    ]
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{metric}' AS metric, '{column}' AS column_name,
                   {value} AS metric_value FROM {table}"""
        for metric, column, value in metrics
    )


QUALITY_REPORT_SQL = f"""
WITH artists_data AS ({INGEST_ARTISTS_SQL}), songs_data AS ({INGEST_SONGS_SQL}),
     users_data AS ({INGEST_USERS_SQL})
{_quality_report_sql("artists_data", ARTIST.schema, lenient=True)}
UNION ALL {_quality_report_sql("songs_data", SONG.schema, lenient=True)}
UNION ALL {_quality_report_sql("users_data", USER.schema, lenient=False)}
"""


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, blanks, distinct values, skew and extremes of every raw column."""
    inputs = Inputs(spark, data_dir)
    profiles = {
        name: quality.profile_columns(inputs.table(name)) for name in _PROFILED_TABLES
    }
    return union_with_label("table_name", profiles)


def _column_profile_sql(table: str, column: str, kind: str) -> str:
    string_expr = column if kind == "string" else "NULL::VARCHAR"
    numeric_expr = column if kind in ("int", "bigint") else "NULL::BIGINT"
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count,
               count(*) FILTER (trim({string_expr}, ' ') = '') AS blank_count,
               count(DISTINCT {column}) AS distinct_count,
               (SELECT coalesce(max(n), 0)
                FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column})) AS top_count,
               min({numeric_expr})::BIGINT AS min_number, max({numeric_expr})::BIGINT AS max_number,
               max(length({string_expr}))::INTEGER AS max_length
        FROM {table}"""


PROFILE_RAW_COLUMNS_SQL = " UNION ALL ".join(
    _column_profile_sql(table, *column)
    for table in _PROFILED_TABLES
    for column in _columns(SCHEMAS[table])
)


def check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per validation rule in the raw tables to show why ingestion drops rows."""
    inputs = Inputs(spark, data_dir)
    results = {}
    for entity in ENTITIES:
        standardized_df = entity.standardize(inputs.export(entity))
        rules = {rule.name: rule.holds(standardized_df) for rule in entity.rules}
        results[entity.raw_table] = quality.check_rules(standardized_df, rules)
    rules = {
        **validity_rules(),
        "not_from_future": F.col("event_ts") <= F.col("received_at"),
    }
    results["user_activity"] = quality.check_rules(inputs.activity, rules)
    return union_with_label("table_name", results)


CHECK_RULES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule_name, count(*) AS checked_rows,
           count(*) FILTER (({predicate}) IS NOT TRUE) AS violations,
           violations / nullif(checked_rows, 0) AS violation_rate, violations = 0 AS passed
    FROM {f"({sql.standardized_songs(table)})" if table == "raw_songs" else table}"""
    for table, rule, predicate in (
        ("raw_artists", "artist_id_positive", "artist_id > 0"),
        ("raw_songs", "duration_above_60", "duration_sec > 60"),
        ("raw_songs", "title_two_characters", "length(song_title) >= 2"),
        ("raw_songs", "artist_id_positive", "artist_id > 0"),
        ("raw_users", "age_13_to_85", "age BETWEEN 13 AND 85"),
        (
            "user_activity",
            "ids_present",
            "list_count([event_id, user_id, song_id]) = 3",
        ),
        ("user_activity", "time_present", "event_ts IS NOT NULL"),
        ("user_activity", "action_known", f"lower(trim(action, ' ')) IN {ACTIONS}"),
        ("user_activity", "not_from_future", "event_ts <= received_at"),
    )
)


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid artist, song and user rows and return them with their rejection reasons."""
    inputs = Inputs(spark, data_dir)
    quarantine_dir = create_scratch_folder(spark, "quarantine")
    rejects = {
        entity.name: deliveries.quarantine_rejects(
            inputs.export(entity), entity, quarantine_dir
        ).select(
            F.col(entity.key).alias("record_id"),
            F.col(text_column).alias("raw_text"),
            "reasons",
        )
        for entity, text_column in (
            (ARTIST, "artist_name"),
            (SONG, "song_title"),
            (USER, "name"),
        )
    }
    return union_with_label("entity", rejects)


QUARANTINE_REJECTS_SQL = f"""
SELECT * FROM (
    SELECT 'artist' AS entity, artist_id AS record_id, artist_name AS raw_text,
           if(artist_id > 0, '', 'bad_artist_id') AS reasons
    FROM {sql.ARTIST_EXPORT}
    UNION ALL
    SELECT 'song', song_id, raw_text,
           concat_ws(',', if(artist_id > 0, NULL, 'bad_artist_id'),
                     if(duration_sec > 60, NULL, 'bad_duration'),
                     if(length(song_title) >= 2, NULL, 'bad_title'))
    FROM ({sql.standardized_songs(f"(SELECT *, song_title AS raw_text FROM {sql.SONG_EXPORT})")})
    UNION ALL
    SELECT 'user', user_id, name, if(age BETWEEN 13 AND 85, '', 'bad_age') FROM {sql.USER_EXPORT})
WHERE reasons <> ''
"""


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys after cleaning: song to artist, event to song and event to user."""
    inputs = Inputs(spark, data_dir)
    orphans_by_relation = {
        "song_artist": quality.missing_parents(
            inputs.songs, inputs.artists, "artist_id"
        ),
        "event_song": quality.missing_parents(inputs.events, inputs.songs, "song_id"),
        "event_user": quality.missing_parents(
            inputs.events, inputs.cleaned(USER), "user_id"
        ),
    }
    return union_with_label("relation", orphans_by_relation)


ORPHAN_KEYS_SQL = f"""
WITH events AS ({CLEAN_ACTIVITY_SQL}), songs AS ({INGEST_SONGS_SQL})
SELECT 'song_artist' AS relation, artist_id AS missing_id, count(*) AS child_rows
FROM songs ANTI JOIN ({INGEST_ARTISTS_SQL}) USING (artist_id) GROUP BY artist_id
UNION ALL
SELECT 'event_song', song_id, count(*) FROM events ANTI JOIN songs USING (song_id) GROUP BY song_id
UNION ALL
SELECT 'event_user', user_id, count(*)
FROM events ANTI JOIN ({INGEST_USERS_SQL}) USING (user_id) GROUP BY user_id
"""


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys and the columns, if any, in which their rows conflict."""
    inputs = Inputs(spark, data_dir)
    conflicts = {
        entity.name: quality.key_conflicts(
            entity.accepted(inputs.export(entity)), entity.key, entity.attributes
        )
        for entity in ENTITIES
    }
    return union_with_label("entity", conflicts)


def _key_conflicts_sql(name: str, rows: str, *columns: str) -> str:
    conflicting_columns_sql = ", ".join(
        f"if(count(DISTINCT [{c}]) > 1, '{c}', NULL)" for c in columns
    )
    return f"""
        SELECT '{name}' AS entity, {name}_id AS record_id, count(*) AS row_count,
               count(DISTINCT ({", ".join(columns)})) AS versions,
               concat_ws(',', {conflicting_columns_sql}) AS conflicting_columns
        FROM ({rows}) WHERE {name}_id IS NOT NULL GROUP BY {name}_id HAVING count(*) > 1"""


DUPLICATE_KEY_CONFLICTS_SQL = f"""
WITH artists AS ({sql.standardized_artists(sql.ARTIST_EXPORT)})
{_key_conflicts_sql("artist", "FROM artists WHERE artist_id > 0", "artist_name", "country")}
UNION ALL {_key_conflicts_sql("song", sql.valid_songs(sql.SONG_EXPORT), *SONG.attributes)}
UNION ALL {_key_conflicts_sql("user", INGEST_USERS_SQL, "name", "age", "country")}
"""


def unmapped_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each country spelling that is missing from the alias list."""
    inputs = Inputs(spark, data_dir)
    unmapped = {
        name: quality.unmapped_spellings(inputs.table(name))
        for name in _TABLES_WITH_COUNTRY
    }
    return union_with_label("table_name", unmapped)


UNMAPPED_COUNTRIES_SQL = """
WITH spellings AS (
    SELECT table_name, lower(trim(coalesce(country, ''), ' ')) AS spelling, count(*) AS row_count
    FROM (SELECT 'raw_artists' AS table_name, country FROM raw_artists
          UNION ALL SELECT 'artist_metadata', country FROM artist_metadata
          UNION ALL SELECT 'raw_users', country FROM raw_users)
    GROUP BY ALL)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY table_name) AS share
FROM spellings
QUALIFY spelling NOT IN ('india', 'united states', 'usa', 'us', 'united kingdom', 'uk')
"""


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalous daily event counts per action, using the previous 14 days as the baseline."""
    return feed_health.daily_volume_anomalies(Inputs(spark, data_dir).events)


DAILY_VOLUME_ANOMALIES_SQL = f"""
WITH events AS (SELECT *, event_ts::DATE AS event_date FROM ({CLEAN_ACTIVITY_SQL})),
grid AS (
    SELECT event_date, unnest(['play', 'pause', 'skip', 'like']) AS action
    FROM ({sql.date_spine("events")})),
counts AS (
    SELECT event_date, action, count(event_id) AS event_count
    FROM grid LEFT JOIN events USING (event_date, action) GROUP BY ALL),
baselines AS (
    SELECT *, if(count(*) OVER w = 14, avg(event_count) OVER w, NULL) AS baseline_mean,
           if(count(*) OVER w = 14, stddev_samp(event_count) OVER w, NULL) AS baseline_stddev
    FROM counts
    WINDOW w AS (PARTITION BY action ORDER BY event_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING))
SELECT *, coalesce(abs(event_count - baseline_mean) > 3 * baseline_stddev, false) AS is_anomaly
FROM baselines
"""


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deliveries per day that each candidate watermark delay would treat as late."""
    return feed_health.late_event_audit(
        standardize_events(Inputs(spark, data_dir).activity)
    )


LATE_EVENT_AUDIT_SQL = f"""
WITH lags AS (
    SELECT received_at::DATE AS received_date,
           epoch_us(max(event_ts) OVER (
               ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
           - epoch_us(event_ts) AS lag_micros
    FROM ({STANDARDIZE_EVENTS_SQL}))
SELECT received_date, delay_minutes, count(*) AS deliveries,
       count(*) FILTER (lag_micros > delay_minutes * 60000000::BIGINT) AS late_rows,
       late_rows / deliveries AS late_share
FROM (SELECT *, unnest([10, 60, 360, 1440]) AS delay_minutes FROM lags)
GROUP BY received_date, delay_minutes
"""


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the redeliveries per day that each candidate deduplication window would miss."""
    return feed_health.redelivery_audit(
        standardize_events(Inputs(spark, data_dir).activity)
    )


REDELIVERY_AUDIT_SQL = f"""
WITH lags AS (
    SELECT (min(received_at) OVER w)::DATE AS received_date,
           epoch_us(received_at) - epoch_us(min(received_at) OVER w) AS lag_micros
    FROM ({STANDARDIZE_EVENTS_SQL})
    WINDOW w AS (PARTITION BY event_id ORDER BY received_at)
    QUALIFY row_number() OVER w > 1)
SELECT received_date, delay_minutes, count(*) AS repeats,
       count(*) FILTER (lag_micros > delay_minutes * 60000000::BIGINT) AS late_rows,
       late_rows / repeats AS late_share
FROM (SELECT *, unnest([10, 60, 360, 1440]) AS delay_minutes FROM lags)
GROUP BY received_date, delay_minutes
"""


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types observed per topic, with first-seen and last-seen timestamps."""
    return feed_health.profile_message_fields(
        Inputs(spark, data_dir).table("topic_messages")
    )


MESSAGE_SCHEMA_DRIFT_SQL = f"""{sql.MESSAGE_BODIES_CTE}
SELECT topic, field,
       CASE WHEN {sql.json_integer("field")} IS NOT NULL THEN 'integer'
            WHEN json_type(body, field) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(body, field) = 'VARCHAR' THEN 'string'
            ELSE lower(json_type(body, field)) END AS kind,
       count(*) AS messages, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (SELECT *, unnest(json_keys(body)) AS field FROM bodies)
GROUP BY ALL
"""


def gate_activity_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each daily batch that passes the quality checks and quarantine failed batches in full."""
    quality_gate = ActivityQualityGate(spark, create_scratch_folder(spark, "gate"))
    quality_gate.admit(Inputs(spark, data_dir).activity)
    return quality_gate.report()


GATE_ACTIVITY_BATCHES_SQL = f"""
WITH valid AS (
    SELECT received_at::DATE AS received_date, count(*) AS deliveries,
           count(DISTINCT event_id) AS events
    FROM ({STANDARDIZE_EVENTS_SQL}) GROUP BY ALL),
measured AS (
    SELECT received_date, row_count, row_count - coalesce(deliveries, 0) AS invalid_rows,
           coalesce(deliveries - events, 0) AS repeated_rows,
           median(row_count) OVER (
               ORDER BY received_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline_rows
    FROM (SELECT received_at::DATE AS received_date, count(*) AS row_count
          FROM user_activity GROUP BY ALL)
    LEFT JOIN valid USING (received_date))
SELECT *, concat_ws(',', if(10 * invalid_rows > row_count, 'invalid', NULL),
                    if(10 * repeated_rows > row_count, 'repeats', NULL),
                    if(2 * row_count < baseline_rows, 'volume', NULL)) AS failed_checks,
       if(failed_checks = '', row_count - invalid_rows, 0) AS published_rows,
       if(failed_checks = '', 0, row_count) AS held_rows
FROM measured
"""
