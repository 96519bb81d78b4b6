"""Dimension and fact tables and their incremental maintenance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.functions.times import week_start
from listenlake.jobs import compaction, erasure, fact_table, star_schema
from listenlake.jobs.incremental import EventStore, SessionStore, land_batches
from listenlake.operators import dimensions, history
from listenlake.operators.deliveries import (
    get_accepted_lines,
    validate_lines,
    latest_deliveries,
)
from listenlake.operators.entities import ARTIST, SONG, Entity
from listenlake.operators.events import clean_activity
from listenlake.plans import sql_terms as sql
from listenlake.plans.events import (
    CLEAN_ACTIVITY_SQL,
    SESSION_EVENTS,
    STANDARDIZE_EVENTS_SQL,
)
from listenlake.plans.inputs import Inputs
from listenlake.plans.loads import (
    INGEST_ARTISTS_SQL,
    INGEST_SONGS_SQL,
    INGEST_USERS_SQL,
    LOAD_SONG_DELIVERIES_SQL,
)
from listenlake.sources.warehouse import ParquetWarehouse
from listenlake.sources.workspace import materialize, create_scratch_folder


def _publish_and_read(df: DataFrame, table: str) -> DataFrame:
    warehouse = ParquetWarehouse(create_scratch_folder(df.sparkSession, "warehouse"))
    warehouse.replace(df, table)
    return warehouse.read(df.sparkSession, table)


def song_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the song dimension, including artist name and country."""
    return _publish_and_read(Inputs(spark, data_dir).song_dimension, "song_dimension")


SONG_DIMENSION_SQL = f"""
SELECT songs.*, artist_name, country AS artist_country, country IS NOT NULL AS artist_known
FROM ({INGEST_SONGS_SQL}) songs LEFT JOIN ({INGEST_ARTISTS_SQL}) artists USING (artist_id)
"""


def user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the user dimension, deduplicated by ``user_id`` to prevent join fan-out."""
    return _publish_and_read(Inputs(spark, data_dir).users, "user_dimension")


USER_DIMENSION_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY user_id) AS source_rows
FROM ({INGEST_USERS_SQL}) WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY name NULLS LAST, age, country) = 1
"""


def enrich_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a denormalized event table with song, artist, user and session data for analysts."""
    inputs = Inputs(spark, data_dir)
    events = inputs.events_by("user_id")
    joined = dimensions.join_song_user_session(
        events, inputs.song_dimension, inputs.users
    )
    song_cols = [
        "song_title",
        "genre",
        "length_category",
        "artist_name",
        "artist_country",
    ]
    context_cols = ["user_segment", "user_country", "session_no", "session_start"]
    return joined.select(
        "event_id", "user_id", "song_id", "action", *song_cols, *context_cols
    )


ENRICH_ACTIVITY_SQL = f"""
SELECT event_id, user_id, song_id, action, song_title, genre, length_category, artist_name,
       artist_country, user_segment, country AS user_country, session_no,
       min(event_ts) OVER (PARTITION BY user_id, session_no) AS session_start
FROM ({SESSION_EVENTS})
LEFT JOIN ({SONG_DIMENSION_SQL}) USING (song_id) LEFT JOIN ({USER_DIMENSION_SQL}) USING (user_id)
"""

_DERIVED = f"""
    event_ts::DATE AS event_date, hour(event_ts)::INTEGER AS event_hour,
    isodow(event_ts) >= 6 AS is_weekend, {sql.COMPLETION} AS completion"""


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the date, hour, weekend flag and song completion ratio to each event."""
    inputs = Inputs(spark, data_dir)
    events_with_duration = dimensions.with_song(
        inputs.events, inputs.songs, "duration_sec"
    )
    return dimensions.enrich_events(events_with_duration)


ENRICH_EVENTS_SQL = f"""
SELECT events.*, duration_sec, {_DERIVED}
FROM ({CLEAN_ACTIVITY_SQL}) events LEFT JOIN ({INGEST_SONGS_SQL}) USING (song_id)
"""


def build_listening_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date-partitioned fact table, refresh its latest date and copy it to a warehouse."""
    inputs = Inputs(spark, data_dir)
    folder = create_scratch_folder(spark, "fact")
    songs = materialize(inputs.songs, "songs")
    path = f"{folder}/fact"
    fact_table.write_listening_fact(inputs.events_by("user_id"), songs, path)
    latest_dates = fact_table.open_fact_table(spark, path).partitions()[-1:]
    fact = fact_table.refresh_dates(
        songs, path, [date.fromisoformat(day) for day in latest_dates]
    )
    warehouse = ParquetWarehouse(f"{folder}/warehouse")
    warehouse.replace(
        fact, star_schema.FACT_TABLE, fact_table.get_fact_partitions(spark, path)
    )
    return fact


BUILD_LISTENING_FACT_SQL = f"""
SELECT event_id, event_ts, user_id, song_id, action, listened_sec, artist_id, session_no, {_DERIVED}
FROM ({SESSION_EVENTS}) LEFT JOIN ({INGEST_SONGS_SQL}) USING (song_id)
"""


def incremental_listening_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the fact table, then merge in the last arrival date, including late events."""
    inputs = Inputs(spark, data_dir)
    path = f"{create_scratch_folder(spark, 'fact')}/fact"
    songs = materialize(inputs.songs, "songs")
    load_date = inputs.last_arrival
    historical = inputs.activity_by("user_id").filter(
        F.to_date("received_at") < F.lit(load_date)
    )
    fact_table.write_listening_fact(clean_activity(historical), songs, path)
    return fact_table.extend_fact(inputs.activity, songs, path, since=load_date)


INCREMENTAL_LISTENING_FACT_SQL = BUILD_LISTENING_FACT_SQL


def publish_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table and four dimensions with referential integrity; return row counts."""
    inputs = Inputs(spark, data_dir)
    warehouse = ParquetWarehouse(create_scratch_folder(spark, "star"))
    songs = materialize(inputs.songs, "songs")
    fact = materialize(
        fact_table.build_fact_rows(inputs.events_by("user_id"), songs), "fact"
    )
    star_schema.publish_star_schema(
        fact, songs, inputs.artists, inputs.users, warehouse
    )
    audit = star_schema.audit_star(star_schema.read_star(spark, warehouse))
    return audit.select("table_name", "row_count", "placeholder_rows", "unused_rows")


def _dimension_counts_sql(
    table: str, key: str, source: str, referencing_table: str
) -> str:
    return f"""
        SELECT '{table}', count(*),
               count(*) FILTER (NOT EXISTS (FROM {source} l WHERE l.{key} = members.{key})),
               count(*) FILTER (NOT EXISTS (FROM fact WHERE fact.{key} = members.{key}))
        FROM (SELECT {key} FROM {source} UNION SELECT {key} FROM {referencing_table}) members
        WHERE {key} IS NOT NULL"""


PUBLISH_STAR_SCHEMA_SQL = f"""
WITH fact AS ({BUILD_LISTENING_FACT_SQL}),
     songs AS (FROM ({INGEST_SONGS_SQL}) WHERE song_id IS NOT NULL),
     artists AS ({INGEST_ARTISTS_SQL}), users AS ({USER_DIMENSION_SQL}),
     dates AS ({sql.date_spine("fact")})
SELECT 'fact_listening' AS table_name, count(*) AS row_count, 0::BIGINT AS placeholder_rows,
       0::BIGINT AS unused_rows
FROM fact
UNION ALL {_dimension_counts_sql("dim_song", "song_id", "songs", "fact")}
UNION ALL {_dimension_counts_sql("dim_user", "user_id", "users", "fact")}
UNION ALL {_dimension_counts_sql("dim_artist", "artist_id", "artists", "songs")}
UNION ALL {_dimension_counts_sql("dim_date", "event_date", "dates", "fact")}
"""


def incremental_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge activity into a date-partitioned event table, one batch per arrival week.

    The job stops after the first batch, and a second run processes the remaining batches.
    """
    folder = create_scratch_folder(spark, "event-store")
    landing_path = f"{folder}/landed"
    table_path = f"{folder}/events"
    land_batches(
        Inputs(spark, data_dir).activity, week_start("received_at"), landing_path
    )
    EventStore(spark, table_path).catch_up(landing_path, at_most=1)
    restarted_store = EventStore(spark, table_path)
    restarted_store.catch_up(landing_path)
    return restarted_store.read()


INCREMENTAL_FACT_MERGE_SQL = f"""
SELECT events.*, event_ts::DATE AS event_date, first_batch, last_batch
FROM ({CLEAN_ACTIVITY_SQL}) events
JOIN (
    SELECT event_id, date_trunc('week', min(received_at))::DATE AS first_batch,
           date_trunc('week', max(received_at))::DATE AS last_batch
    FROM ({STANDARDIZE_EVENTS_SQL}) GROUP BY event_id) USING (event_id)
"""


def incremental_session_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sessions as of a week ago, then update them with the events received since."""
    store = SessionStore(spark, create_scratch_folder(spark, "session-store"))
    batches = Inputs(spark, data_dir).history_and_last_week()
    for batch_id, raw_events in batches.items():
        store.apply(batch_id, raw_events)
    return store.read_changes(max(batches))


def _sessions_sql(relation: str) -> str:
    deduplicated = f"""(
        FROM {relation}
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_ts, user_id) = 1)"""
    return f"""
        SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
               count(*) AS event_count
        FROM ({sql.with_sessions(deduplicated)}) GROUP BY user_id, session_no"""


INCREMENTAL_SESSION_REPAIR_SQL = f"""
WITH deliveries AS ({STANDARDIZE_EVENTS_SQL}),
early AS (
    FROM deliveries WHERE received_at < (SELECT max(received_at)::DATE - 6 FROM user_activity))
SELECT s.*, count(old.user_id) AS replaces,
       CASE WHEN count(old.user_id) = 0 THEN 'new'
            WHEN bool_or(old.session_start = s.session_start AND old.session_end = s.session_end
                         AND old.event_count = s.event_count) THEN 'unchanged'
            ELSE 'revised' END AS status
FROM ({_sessions_sql("deliveries")}) s
LEFT JOIN ({_sessions_sql("early")}) old ON old.user_id = s.user_id
    AND old.session_start <= s.session_end AND old.session_end >= s.session_start
GROUP BY s.user_id, s.session_start, s.session_end, s.event_count
"""


def erase_underage_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the events, then delete those of users below the minimum account age."""
    inputs = Inputs(spark, data_dir)
    store = EventStore(spark, create_scratch_folder(spark, "erasure"))
    store.merge(inputs.last_arrival, inputs.activity)
    erasure.erase_users(
        store.table, "underage", erasure.find_underage_users(inputs.table("raw_users"))
    )
    return store.read().drop("first_batch", "last_batch")


ERASE_UNDERAGE_ACTIVITY_SQL = f"""
SELECT *, event_ts::DATE AS event_date
FROM ({CLEAN_ACTIVITY_SQL})
ANTI JOIN (SELECT user_id FROM raw_users GROUP BY user_id HAVING max(age) BETWEEN 0 AND 12)
    USING (user_id)
"""


def _history(inputs: Inputs, entity: Entity) -> DataFrame:
    updates = inputs.table(entity.update_table)
    versions = history.build_scd2_history(inputs.cleaned(entity), updates, entity)
    return _publish_and_read(versions, f"{entity.name}_history")


def _periods(versions_sql: str, key: str, tracked_cols: str) -> str:
    return f"""
        WITH changes AS (
            SELECT * FROM (SELECT *, ({tracked_cols}) AS state FROM ({versions_sql}))
            QUALIFY state IS DISTINCT FROM lag(state) OVER (
                PARTITION BY {key} ORDER BY updated_at NULLS FIRST))
        SELECT {key}, (row_number() OVER w)::INTEGER AS version_no, {tracked_cols},
               updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
               lead(updated_at) OVER w IS NULL AS is_current
        FROM changes
        WINDOW w AS (PARTITION BY {key} ORDER BY updated_at NULLS FIRST)"""


def song_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SCD Type 2 song history, with a validity period for each version."""
    return _history(Inputs(spark, data_dir), SONG)


SONG_VERSIONS = f"""
SELECT * FROM (
    SELECT *, NULL::TIMESTAMP AS updated_at FROM ({INGEST_SONGS_SQL})
    UNION ALL BY NAME
    SELECT * EXCLUDE (received_at) FROM ({sql.valid_songs("song_metadata")})
    WHERE updated_at IS NOT NULL)
WHERE song_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY song_id, updated_at
    ORDER BY song_title, artist_id, genre NULLS LAST, duration_sec) = 1
"""

SONG_HISTORY_SQL = _periods(
    SONG_VERSIONS, "song_id", "song_title, artist_id, genre, duration_sec"
)


def artist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SCD Type 2 history of each artist's name and country."""
    return _history(Inputs(spark, data_dir), ARTIST)


ARTIST_VERSIONS = f"""
SELECT * FROM (
    SELECT *, NULL::TIMESTAMP AS updated_at FROM ({INGEST_ARTISTS_SQL})
    UNION ALL
    SELECT * EXCLUDE (received_at) FROM ({sql.standardized_artists("artist_metadata")})
    WHERE artist_id > 0 AND updated_at IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY artist_id, updated_at ORDER BY artist_name NULLS LAST, country) = 1
"""

ARTIST_HISTORY_SQL = _periods(ARTIST_VERSIONS, "artist_id", "artist_name, country")


def plays_as_of_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each play to an artist and genre with a point-in-time join on song history."""
    inputs = Inputs(spark, data_dir)
    return history.plays_as_of(inputs.events_by("song_id"), _history(inputs, SONG))


PLAYS_AS_OF_CATALOG_SQL = f"""
WITH history AS ({SONG_HISTORY_SQL})
SELECT event_id, e.song_id, event_ts, h.version_no, h.artist_id, h.genre,
       coalesce(h.artist_id <> today.artist_id, false) AS reassigned
FROM ({CLEAN_ACTIVITY_SQL}) e
LEFT JOIN history h ON h.song_id = e.song_id
    AND coalesce(h.valid_from, '-infinity') <= event_ts
    AND coalesce(h.valid_to, 'infinity') > event_ts
LEFT JOIN (FROM history WHERE is_current) today ON today.song_id = e.song_id
WHERE action = 'play'
"""


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the song table against the delivered songs, returning inserts, updates and deletes."""
    inputs = Inputs(spark, data_dir)
    incoming_songs = get_accepted_lines(validate_lines(inputs.table("csv_lines"), SONG))
    return history.diff_snapshots(
        inputs.songs, latest_deliveries(incoming_songs, SONG), SONG
    )


CATALOG_CHANGES_SQL = f"""
SELECT song_id,
       CASE WHEN old.song_id IS NULL THEN 'insert' WHEN new.song_id IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       new.song_title, new.artist_id, new.genre, new.duration_sec,
       if(change_type = 'update', concat_ws(',',
           if(old.song_title <> new.song_title, 'song_title', NULL),
           if(old.artist_id <> new.artist_id, 'artist_id', NULL),
           if(old.genre IS DISTINCT FROM new.genre, 'genre', NULL),
           if(old.duration_sec <> new.duration_sec, 'duration_sec', NULL)), NULL) AS changed_columns
FROM (FROM ({INGEST_SONGS_SQL}) WHERE song_id IS NOT NULL) old
FULL JOIN ({LOAD_SONG_DELIVERIES_SQL}) new USING (song_id)
WHERE changed_columns IS DISTINCT FROM ''
"""


def compact_activity_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land activity by arrival date, compact it by event date, and return partition statistics."""
    folder = create_scratch_folder(spark, "compaction")
    landed = compaction.land_by_arrival_date(
        Inputs(spark, data_dir).activity, f"{folder}/landed"
    )
    compacted = compaction.compact_by_event_date(
        landed, f"{folder}/landed", f"{folder}/compacted"
    )
    return compaction.describe_partitions(compacted)


# Expected result, provided each date partition fits in a single file.
SINGLE_FILE_PARTITIONS_SQL = """
SELECT event_ts::DATE AS event_date, count(*) AS row_count,
       count(DISTINCT event_id) AS distinct_events,
       count(DISTINCT received_at::DATE) AS arrival_days, max(received_at) AS last_received,
       1::BIGINT AS file_count
FROM user_activity GROUP BY event_date
"""
