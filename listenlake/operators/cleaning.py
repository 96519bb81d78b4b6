"""Cleaning rules for artists, songs and users.

Every rule takes and returns a DataFrame and passes unknown columns through. All rules except
deduplication are stateless, so streaming jobs reuse them. Order matters: text is title-cased before
invalid characters are removed and is not trimmed again, and filters run before deduplication.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from listenlake.functions.columns import named, pushdown_barrier
from listenlake.functions.numbers import parse_integer
from listenlake.functions.text import COUNTRY_ALIASES, OTHER_COUNTRY, country_to_market
from listenlake.operators.ranking import keep_first, deduplicate_by_id

# Characters to remove from artist names and song titles.
ARTIST_NAME_INVALID_CHARS = r"[^a-zA-Z\s.]"
SONG_TITLE_INVALID_CHARS = r"[^a-zA-Z0-9 ]"

# Songs: minimum duration (exclusive), minimum title length and the Standard duration range.
DURATION_THRESHOLD_SEC = 60
MIN_TITLE_LENGTH = 2
STANDARD_FROM_SEC, STANDARD_THROUGH_SEC = 150, 240

# Users: valid age range, age segment boundaries and the default country.
MIN_AGE, MAX_AGE = 13, 85
ADULT_FROM = 18
ADULT_THROUGH = 40
MIDDLE_THROUGH = 60
UNKNOWN_COUNTRY = "UNKNOWN"

# Non-key columns of each entity, in tie-breaking order for deduplication.
ARTIST_ATTRIBUTES = ("artist_name", "country")
SONG_ATTRIBUTES = ("song_title", "artist_id", "genre", "duration_sec")
USER_ATTRIBUTES = ("name", "age", "country")


def empty_as_null(df: DataFrame) -> DataFrame:
    """Convert empty strings to null, matching the CSV reader."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: F.when(named(name) != "", named(name)) for name in string_cols}
    )


def title_case(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Trim spaces, capitalize each space-separated word and lower-case the rest."""
    return df.withColumns({name: F.initcap(F.trim(named(name))) for name in cols})


def coerce_int(df: DataFrame, cols: Iterable[str], to: str = "int") -> DataFrame:
    """Cast numeric or string columns to integers, truncating fractions and nulling bad values."""
    return df.withColumns({name: _parse_bigint(df, name).try_cast(to) for name in cols})


def _parse_bigint(df: DataFrame, name: str) -> Column:
    if isinstance(df.schema[name].dataType, NumericType):
        return named(name)
    return parse_integer(named(name).cast("string"), "bigint")


def scrub_artist_name(df: DataFrame) -> DataFrame:
    """Keep only ASCII letters, whitespace and dots in ``artist_name``."""
    return df.withColumn(
        "artist_name", F.regexp_replace("artist_name", ARTIST_NAME_INVALID_CHARS, "")
    )


def canonical_country(
    df: DataFrame,
    aliases: Mapping[str, Sequence[str]] = COUNTRY_ALIASES,
    default: str = OTHER_COUNTRY,
) -> DataFrame:
    """Map ``country`` aliases to their canonical market, falling back to ``default``."""
    return df.withColumn("country", country_to_market("country", aliases, default))


def has_artist_id(df: DataFrame) -> Column:
    """Check that ``artist_id`` is positive. Referential integrity is not checked."""
    return _parse_bigint(df, "artist_id").try_cast("bigint") > 0


def filter_valid_artist_ids(df: DataFrame) -> DataFrame:
    """Keep artists with a valid id."""
    return df.filter(has_artist_id(df))


def dedup_artists(df: DataFrame) -> DataFrame:
    """Deduplicate by ``artist_id``, keeping the first row ordered by name and country."""
    return keep_first(df, ["artist_id"], ARTIST_ATTRIBUTES)


def standardize_artists(raw: DataFrame) -> DataFrame:
    """Standardize artist columns without dropping rows."""
    return (
        raw.transform(title_case, ["artist_name"])
        .transform(scrub_artist_name)
        .transform(canonical_country)
        .transform(coerce_int, ["artist_id"], "bigint")
    )


def accepted_artists(raw: DataFrame) -> DataFrame:
    """Return standardized artist rows that pass validation, including duplicates."""
    return filter_valid_artist_ids(standardize_artists(raw))


def clean_artists(raw: DataFrame) -> DataFrame:
    """Build the artist table with one valid row per id."""
    return dedup_artists(accepted_artists(raw))


def scrub_song_title(df: DataFrame) -> DataFrame:
    """Keep only ASCII letters, digits and spaces in ``song_title``."""
    return df.withColumn(
        "song_title", F.regexp_replace("song_title", SONG_TITLE_INVALID_CHARS, "")
    )


def has_duration(df: DataFrame, above: int = DURATION_THRESHOLD_SEC) -> Column:
    """Check that the duration in whole seconds is strictly greater than ``above``."""
    return _parse_bigint(df, "duration_sec").try_cast("int") > above


def valid_duration(df: DataFrame, above: int = DURATION_THRESHOLD_SEC) -> DataFrame:
    """Keep songs longer than ``above`` seconds."""
    return df.filter(has_duration(df, above))


def has_title() -> Column:
    """Check that the title meets the minimum length, including spaces."""
    return F.length("song_title") >= MIN_TITLE_LENGTH


def valid_title(df: DataFrame) -> DataFrame:
    """Keep songs with a valid title."""
    return df.filter(has_title())


def valid_song_artist(df: DataFrame) -> DataFrame:
    """Keep songs with a valid artist id."""
    return df.filter(has_artist_id(df))


def length_category(df: DataFrame) -> DataFrame:
    """Add ``length_category``: Short, Standard or Long."""
    seconds = _parse_bigint(df, "duration_sec")
    category = F.when(seconds < STANDARD_FROM_SEC, "Short").when(
        seconds <= STANDARD_THROUGH_SEC, "Standard"
    )
    return df.withColumn("length_category", category.otherwise("Long"))


def dedup_songs(df: DataFrame) -> DataFrame:
    """Deduplicate by ``song_id``, valid or not, keeping the first row in attribute order."""
    return deduplicate_by_id(df, "song_id", SONG_ATTRIBUTES)


def standardize_songs(raw: DataFrame) -> DataFrame:
    """Standardize song columns and add ``length_category`` without dropping rows."""
    return (
        raw.transform(title_case, ["song_title", "genre"])
        .transform(scrub_song_title)
        .transform(coerce_int, ["song_id", "artist_id"], "bigint")
        .transform(coerce_int, ["duration_sec"])
        .withColumn("song_title", pushdown_barrier("song_title"))
        .withColumn("duration_sec", pushdown_barrier("duration_sec"))
        .transform(length_category)
    )


def accepted_songs(raw: DataFrame) -> DataFrame:
    """Return standardized song rows that pass validation, including duplicates."""
    return (
        standardize_songs(raw)
        .transform(valid_duration)
        .transform(valid_title)
        .transform(valid_song_artist)
    )


def clean_songs(raw: DataFrame) -> DataFrame:
    """Build the song table with one valid row per id."""
    return dedup_songs(accepted_songs(raw))


def split_name(df: DataFrame) -> DataFrame:
    """Add the first two tokens of the untrimmed ``name`` as ``first_name`` and ``last_name``."""
    tokens = F.split("name", " ", 3)
    return df.withColumns(
        {"first_name": F.get(tokens, 0), "last_name": F.get(tokens, 1)}
    )


def default_last_name(df: DataFrame) -> DataFrame:
    """Replace a null ``last_name`` with an empty string."""
    return df.withColumn("last_name", F.coalesce("last_name", F.lit("")))


def capitalize_name_parts(df: DataFrame) -> DataFrame:
    """Capitalize ``first_name`` and ``last_name``."""
    return df.withColumns(
        {part: F.initcap(part) for part in ("first_name", "last_name")}
    )


def upper_country(df: DataFrame) -> DataFrame:
    """Trim and upper-case ``country`` without resolving aliases."""
    return df.withColumn("country", F.upper(F.trim("country")))


def fill_country(df: DataFrame, value: str = UNKNOWN_COUNTRY) -> DataFrame:
    """Replace a null ``country`` with ``value``, leaving empty strings unchanged."""
    return df.withColumn("country", F.coalesce("country", F.lit(value)))


def has_age(df: DataFrame, low: int = MIN_AGE, high: int = MAX_AGE) -> Column:
    """Check that ``age`` is between ``low`` and ``high``, inclusive."""
    return _parse_bigint(df, "age").between(low, high)


def filter_valid_ages(
    df: DataFrame, low: int = MIN_AGE, high: int = MAX_AGE
) -> DataFrame:
    """Keep users whose age is in the valid range."""
    return df.filter(has_age(df, low, high))


def age_segment(df: DataFrame) -> DataFrame:
    """Add ``user_segment``: Teen, Adult, Middle adulthood or Senior."""
    age = _parse_bigint(df, "age")
    segment = (
        F.when(age < ADULT_FROM, "Teen")
        .when(age <= ADULT_THROUGH, "Adult")
        .when(age <= MIDDLE_THROUGH, "Middle adulthood")
    )
    return df.withColumn("user_segment", segment.otherwise("Senior"))


def standardize_users(raw: DataFrame) -> DataFrame:
    """Standardize user columns and add ``user_segment`` without dropping rows."""
    return (
        raw.transform(split_name)
        .transform(default_last_name)
        .transform(capitalize_name_parts)
        .transform(upper_country)
        .transform(fill_country)
        .transform(age_segment)
    )


def clean_users(raw: DataFrame) -> DataFrame:
    """Build the user table from standardized rows with a valid age, keeping duplicates."""
    return filter_valid_ages(standardize_users(raw))
