"""Individual cleaning rules, each applied in isolation to a full raw table.

These plans show the effect of a single rule, which is not visible in the final ingestion output.
"""

from pyspark.sql import DataFrame, SparkSession

from listenlake.operators import cleaning
from listenlake.plans import sql_terms as sql
from listenlake.sources.tables import read_table

_FIRST_NAME = "string_split(name, ' ')[1]"
_LAST_NAME = "string_split(name, ' ')[2]"


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim song titles and genres and convert them to title case."""
    return cleaning.title_case(
        read_table(spark, data_dir, "raw_songs"), ["song_title", "genre"]
    )


TITLE_CASE_SQL = f"""
SELECT * REPLACE (
    {sql.title_cased("song_title")} AS song_title, {sql.title_cased("genre")} AS genre)
FROM raw_songs
"""


def scrub_artist_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all characters except ASCII letters, whitespace and periods from artist names."""
    return cleaning.scrub_artist_name(read_table(spark, data_dir, "raw_artists"))


SCRUB_ARTIST_NAME_SQL = r"""
SELECT * REPLACE (regexp_replace(artist_name, '[^a-zA-Z \t\n\x0B\f\r.]', '', 'g') AS artist_name)
FROM raw_artists
"""


def scrub_song_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all characters except ASCII letters, digits and spaces from song titles."""
    return cleaning.scrub_song_title(read_table(spark, data_dir, "raw_songs"))


SCRUB_SONG_TITLE_SQL = """
SELECT * REPLACE (regexp_replace(song_title, '[^a-zA-Z0-9 ]', '', 'g') AS song_title) FROM raw_songs
"""


def canonical_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map artist countries to canonical market names."""
    return cleaning.canonical_country(read_table(spark, data_dir, "raw_artists"))


CANONICAL_COUNTRY_SQL = (
    f"SELECT * REPLACE ({sql.market('country')} AS country) FROM raw_artists"
)


def coerce_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse song durations as integer seconds."""
    return cleaning.coerce_int(
        read_table(spark, data_dir, "raw_songs"), ["duration_sec"]
    )


COERCE_INT_SQL = f"""
SELECT * REPLACE ({sql.parse_integer("duration_sec")} AS duration_sec) FROM raw_songs
"""


def length_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each song a length category based on its duration."""
    return cleaning.length_category(coerce_int(spark, data_dir))


LENGTH_CATEGORY_SQL = f"SELECT *, {sql.LENGTH_CATEGORY} FROM ({COERCE_INT_SQL})"


def split_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract first and last names from the first two space-separated tokens of each user's name."""
    return cleaning.split_name(read_table(spark, data_dir, "raw_users"))


SPLIT_NAME_SQL = (
    f"SELECT *, {_FIRST_NAME} AS first_name, {_LAST_NAME} AS last_name FROM raw_users"
)


def default_last_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split user names and fill null last names with an empty string."""
    return cleaning.default_last_name(split_name(spark, data_dir))


DEFAULT_LAST_NAME_SQL = f"""
SELECT * REPLACE (coalesce(last_name, '') AS last_name) FROM ({SPLIT_NAME_SQL})
"""


def capitalize_name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split user names and capitalize the first and last names."""
    return cleaning.capitalize_name_parts(split_name(spark, data_dir))


CAPITALIZE_NAME_PARTS_SQL = f"""
SELECT *, {sql.capitalized(_FIRST_NAME)} AS first_name, {sql.capitalized(_LAST_NAME)} AS last_name
FROM raw_users
"""


def upper_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim user countries and convert them to uppercase."""
    return cleaning.upper_country(read_table(spark, data_dir, "raw_users"))


UPPER_COUNTRY_SQL = (
    "SELECT * REPLACE (upper(trim(country, ' ')) AS country) FROM raw_users"
)


def age_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user a segment based on their age."""
    return cleaning.age_segment(read_table(spark, data_dir, "raw_users"))


AGE_SEGMENT_SQL = f"SELECT *, {sql.USER_SEGMENT} FROM raw_users"


def fill_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null user countries with "UNKNOWN"."""
    return cleaning.fill_country(read_table(spark, data_dir, "raw_users"))


FILL_COUNTRY_SQL = (
    "SELECT * REPLACE (coalesce(country, 'UNKNOWN') AS country) FROM raw_users"
)


def valid_artist_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artists with a positive artist ID."""
    return cleaning.filter_valid_artist_ids(read_table(spark, data_dir, "raw_artists"))


VALID_ARTIST_ID_SQL = "SELECT * FROM raw_artists WHERE artist_id > 0"


def valid_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return songs longer than 60 seconds."""
    return cleaning.valid_duration(read_table(spark, data_dir, "raw_songs"))


VALID_DURATION_SQL = (
    f"SELECT * FROM raw_songs WHERE {sql.parse_integer('duration_sec')} > 60"
)


def valid_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return songs whose sanitized title has at least two characters."""
    return cleaning.valid_title(scrub_song_title(spark, data_dir))


VALID_TITLE_SQL = (
    f"SELECT * FROM ({SCRUB_SONG_TITLE_SQL}) WHERE length(song_title) >= 2"
)


def valid_song_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return songs with a positive artist ID."""
    return cleaning.valid_song_artist(read_table(spark, data_dir, "raw_songs"))


VALID_SONG_ARTIST_SQL = "SELECT * FROM raw_songs WHERE artist_id > 0"


def valid_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users aged 13 to 85, inclusive."""
    return cleaning.filter_valid_ages(read_table(spark, data_dir, "raw_users"))


VALID_AGE_SQL = "SELECT * FROM raw_users WHERE age BETWEEN 13 AND 85"


def dedup_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw artists by artist ID."""
    return cleaning.dedup_artists(read_table(spark, data_dir, "raw_artists"))


DEDUP_ARTISTS_SQL = """
SELECT * FROM raw_artists
QUALIFY row_number() OVER (
    PARTITION BY artist_id ORDER BY artist_name NULLS LAST, country NULLS LAST) = 1
"""


def dedup_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw songs by song ID."""
    return cleaning.dedup_songs(read_table(spark, data_dir, "raw_songs"))


DEDUP_SONGS_SQL = """
SELECT * FROM raw_songs
QUALIFY row_number() OVER (
    PARTITION BY song_id
    ORDER BY song_title NULLS LAST, artist_id NULLS LAST, genre NULLS LAST,
             duration_sec NULLS LAST) = 1
"""
