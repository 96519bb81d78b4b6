"""Master data entity definitions shared by batch loads, quality checks and streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from listenlake.functions.columns import concat_true_flags
from listenlake.operators import cleaning

Transform = Callable[[DataFrame], DataFrame]


class ValidationRule(NamedTuple):
    """A predicate on standardized rows and the rejection reason for rows that fail it."""

    name: str
    reason: str
    holds: Callable[[DataFrame], Column]


@dataclass(frozen=True)
class Entity:
    """The name, key, schema, validation rules and cleaning steps of a master data entity."""

    name: str
    key: str
    attributes: tuple[str, ...]
    schema: str
    rules: tuple[ValidationRule, ...]
    standardize: Transform
    accepted: Transform
    clean: Transform
    nan_text_is_missing: bool

    @property
    def plural(self) -> str:
        """The plural name used for the entity's exports and directories."""
        return f"{self.name}s"

    @property
    def raw_table(self) -> str:
        """The name of the raw input table."""
        return f"raw_{self.plural}"

    @property
    def update_table(self) -> str:
        """The name of the update table and topic (artists and songs only)."""
        return f"{self.name}_metadata"

    @property
    def table(self) -> str:
        """The name of the warehouse table."""
        return f"{self.plural}_data"

    def reject_reasons(self, standardized_df: DataFrame) -> Column:
        """Return comma-separated rejection reasons, or an empty string for a valid row."""
        return concat_true_flags(
            {
                rule.reason: ~rule.holds(standardized_df).eqNullSafe(True)
                for rule in self.rules
            }
        )


_ARTIST_ID_RULE = ValidationRule(
    "artist_id_positive", "bad_artist_id", cleaning.has_artist_id
)

ARTIST = Entity(
    name="artist",
    key="artist_id",
    attributes=cleaning.ARTIST_ATTRIBUTES,
    schema="artist_id bigint, artist_name string, country string",
    rules=(_ARTIST_ID_RULE,),
    standardize=cleaning.standardize_artists,
    accepted=cleaning.accepted_artists,
    clean=cleaning.clean_artists,
    nan_text_is_missing=True,
)
SONG = Entity(
    name="song",
    key="song_id",
    attributes=cleaning.SONG_ATTRIBUTES,
    schema=(
        "song_id bigint, song_title string, artist_id bigint, genre string, duration_sec int, "
        "length_category string"
    ),
    rules=(
        _ARTIST_ID_RULE,
        ValidationRule("duration_above_60", "bad_duration", cleaning.has_duration),
        ValidationRule(
            "title_two_characters", "bad_title", lambda _: cleaning.has_title()
        ),
    ),
    standardize=cleaning.standardize_songs,
    accepted=cleaning.accepted_songs,
    clean=cleaning.clean_songs,
    nan_text_is_missing=True,
)
USER = Entity(
    name="user",
    key="user_id",
    attributes=cleaning.USER_ATTRIBUTES,
    schema=(
        "user_id bigint, name string, age int, country string, first_name string, "
        "last_name string, user_segment string"
    ),
    rules=(ValidationRule("age_13_to_85", "bad_age", cleaning.has_age),),
    standardize=cleaning.standardize_users,
    accepted=cleaning.clean_users,
    clean=cleaning.clean_users,
    nan_text_is_missing=False,
)

ENTITIES = (ARTIST, SONG, USER)
