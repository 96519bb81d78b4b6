"""Expressions that the SQL definitions of several queries share."""

ACTION_COUNTS = """
    count(*) FILTER (action = 'play') AS plays, count(*) FILTER (action = 'pause') AS pauses,
    count(*) FILTER (action = 'skip') AS skips, count(*) FILTER (action = 'like') AS likes"""

SECONDS_PLAYED = (
    "coalesce(sum(listened_sec) FILTER (action = 'play'), 0)::BIGINT AS seconds_played"
)

COMPLETION = (
    "CASE WHEN listened_sec > duration_sec THEN 1 ELSE listened_sec / duration_sec END"
)

LENGTH_CATEGORY = """
    CASE WHEN duration_sec < 150 THEN 'Short' WHEN duration_sec <= 240 THEN 'Standard'
         ELSE 'Long' END AS length_category"""

USER_SEGMENT = """
    CASE WHEN age < 18 THEN 'Teen' WHEN age <= 40 THEN 'Adult'
         WHEN age <= 60 THEN 'Middle adulthood' ELSE 'Senior' END AS user_segment"""


def capitalized(text: str) -> str:
    """Each space-separated word with a capital first letter and the rest in lower case."""
    words = f"string_split(lower({text}), ' ')"
    return (
        f"array_to_string(list_transform({words}, lambda w: upper(w[1]) || w[2:]), ' ')"
    )


def title_cased(text: str) -> str:
    """The text without outer spaces, capitalized."""
    return capitalized(f"trim({text}, ' ')")


def parse_integer(text: str, to: str = "INTEGER") -> str:
    """Signed digits with any fraction cut off; null for other text."""
    space = r"[ \t\n\x0B\f\r]*"
    return rf"try_cast(regexp_extract({text}, '^{space}([+-]?\d+)(\.\d*)?{space}$', 1) AS {to})"


def market(country: str) -> str:
    """The market that a spelling of a country stands for."""
    spelling = f"lower(trim({country}, ' '))"
    return f"""
        CASE WHEN {spelling} = 'india' THEN 'India'
             WHEN {spelling} IN ('united states', 'usa', 'us') THEN 'United States'
             WHEN {spelling} IN ('united kingdom', 'uk') THEN 'United Kingdom'
             ELSE 'Other' END"""


def standardized_artists(rows: str) -> str:
    """All the artist rows with cleaned values."""
    name = rf"regexp_replace({title_cased('artist_name')}, '[^a-zA-Z \t\n\x0B\f\r.]', '', 'g')"
    return f"SELECT * REPLACE ({name} AS artist_name, {market('country')} AS country) FROM {rows}"


def standardized_songs(rows: str) -> str:
    """All the song rows with cleaned values."""
    return f"""
        SELECT * REPLACE (
            regexp_replace({title_cased("song_title")}, '[^a-zA-Z0-9 ]', '', 'g') AS song_title,
            {title_cased("genre")} AS genre, {parse_integer("duration_sec")} AS duration_sec)
        FROM {rows}"""


def valid_songs(rows: str) -> str:
    """The cleaned song rows that pass validation, with their length classes."""
    return f"""
        SELECT *, {LENGTH_CATEGORY} FROM ({standardized_songs(rows)})
        WHERE duration_sec > 60 AND length(song_title) >= 2 AND artist_id > 0"""


def valid_users(rows: str) -> str:
    """The cleaned user rows of a plausible age, with their name parts and segments."""
    return f"""
        SELECT * REPLACE (coalesce(upper(trim(country, ' ')), 'UNKNOWN') AS country),
               {capitalized("string_split(name, ' ')[1]")} AS first_name,
               coalesce({capitalized("string_split(name, ' ')[2]")}, '') AS last_name,
               {USER_SEGMENT}
        FROM {rows} WHERE age BETWEEN 13 AND 85"""


def export(table: str, *texts: str) -> str:
    """A raw table with the empty values of some text columns as null."""
    emptied = ", ".join(f"nullif({name}, '') AS {name}" for name in texts)
    return f"(SELECT * REPLACE ({emptied}) FROM {table})"


ARTIST_EXPORT = export("raw_artists", "artist_name", "country")
SONG_EXPORT = export("raw_songs", "song_title", "genre", "duration_sec")
USER_EXPORT = export("raw_users", "name", "country")


def date_spine(events: str) -> str:
    """One ``event_date`` per day from the first event through the last."""
    return f"""
        SELECT unnest(generate_series(min(event_ts)::DATE, max(event_ts)::DATE, INTERVAL 1 DAY))
               ::DATE AS event_date
        FROM {events}"""


def with_sessions(events: str) -> str:
    """The events with their ``session_no``."""
    return f"""
        SELECT * EXCLUDE (opens),
               sum(opens) OVER (PARTITION BY user_id ORDER BY event_ts)::BIGINT AS session_no
        FROM (
            SELECT *, CASE WHEN event_ts <= INTERVAL 30 MINUTE + lag(event_ts) OVER (
                          PARTITION BY user_id ORDER BY event_ts) THEN 0 ELSE 1 END AS opens
            FROM {events})"""


MESSAGE_BODIES_CTE = """
WITH bodies AS MATERIALIZED (
    SELECT message_id, topic, received_at,
           CASE WHEN json_valid(value) THEN if(json_type(value) = 'OBJECT', value, NULL) END AS body
    FROM topic_messages)"""


def json_integer(field: str, to: str = "BIGINT") -> str:
    """A field of a message's ``body`` if it is an integer that fits the type."""
    return f"""if(json_type(body, {field}) IN ('BIGINT', 'UBIGINT'),
                  try_cast(json_extract_string(body, {field}) AS {to}), NULL)"""


def json_string(field: str) -> str:
    """A field of a message's ``body`` if it is a string."""
    return f"if(json_type(body, {field}) = 'VARCHAR', json_extract_string(body, {field}), NULL)"


def json_timestamp(field: str) -> str:
    """A field of a message's ``body``, in UTC, if it is an ISO 8601 time with a zone."""
    text = json_string(field)
    iso_8601 = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
    instant = f"try_cast({text} AS TIMESTAMPTZ)"
    return f"if(regexp_full_match({text}, '{iso_8601}'), make_timestamp(epoch_us({instant})), NULL)"
