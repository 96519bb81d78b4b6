"""Raw input tables and their schemas. All timestamps are timezone-naive and represent UTC."""

from pyspark.sql import DataFrame, SparkSession

from listenlake.sources.files import read_parquet

_ARTIST = "artist_id bigint, artist_name string, country string"
_SONG = "song_id bigint, song_title string, artist_id bigint, genre string, duration_sec string"
_UPDATE_TIMES = "updated_at timestamp_ntz, received_at timestamp_ntz"

EVENT_SCHEMA = (
    "event_id bigint, event_ts timestamp_ntz, user_id bigint, song_id bigint, action string, "
    "listened_sec int"
)

SCHEMAS = {
    "raw_artists": _ARTIST,
    "raw_songs": _SONG,
    "raw_users": "user_id bigint, name string, age int, country string",
    "csv_lines": "file_name string, line_no bigint, entity string, line_text string",
    "user_activity": f"{EVENT_SCHEMA}, received_at timestamp_ntz",
    "song_metadata": f"{_SONG}, {_UPDATE_TIMES}",
    "artist_metadata": f"{_ARTIST}, {_UPDATE_TIMES}",
    "topic_messages": "message_id bigint, topic string, received_at timestamp_ntz, value string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder of files."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])
