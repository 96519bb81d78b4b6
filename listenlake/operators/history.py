"""Master data change tracking: latest versions, SCD Type 2 history and snapshot diffs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.functions.columns import concat_true_flags
from listenlake.functions.times import tumbling_window_start
from listenlake.operators.entities import Entity
from listenlake.operators.events import filter_plays
from listenlake.operators.joins import as_of_join, lookup
from listenlake.operators.ranking import keep_first
from listenlake.operators.running import (
    hot_key_block,
    max_before,
    min_after,
    with_running_aggregates,
    sum_before,
)
from listenlake.operators.skew import hot_keys
from listenlake.sources.workspace import materialize


def get_valid_updates(updates: DataFrame, entity: Entity) -> DataFrame:
    """Return cleaned, valid updates with a non-null key and timestamp. Supports streaming."""
    return entity.accepted(updates).dropna(subset=[entity.key, "updated_at"])


def build_initial_versions(snapshot: DataFrame, entity: Entity) -> DataFrame:
    """Convert a cleaned snapshot to versions whose null ``updated_at`` precedes every update."""
    keyed_df = snapshot.filter(F.col(entity.key).isNotNull())
    return keyed_df.withColumn("updated_at", F.lit(None).cast("timestamp_ntz"))


def latest_versions(versions: DataFrame, entity: Entity) -> DataFrame:
    """Return each key's latest version by ``updated_at``, breaking ties by ascending attributes."""
    return keep_first(versions, [entity.key], entity.attributes, newest=["updated_at"])


def build_scd2_history(
    snapshot: DataFrame, updates: DataFrame, entity: Entity
) -> DataFrame:
    """Build a Type 2 slowly changing dimension with one row per key and validity period.

    No-op updates do not create a version. ``valid_from`` is null for snapshot versions, and
    ``valid_to`` (exclusive) is null for current versions.
    """
    key, attrs = entity.key, entity.attributes
    columns = [key, "updated_at", *attrs]
    versions = (
        build_initial_versions(snapshot, entity)
        .select(*columns)
        .unionByName(get_valid_updates(updates, entity).select(*columns))
        .transform(keep_first, [key, "updated_at"], attrs)
        .select(
            key,
            F.col("updated_at").alias("valid_from"),
            F.struct(*attrs).alias("state"),
        )
    )
    hour = tumbling_window_start(
        F.coalesce("valid_from", F.expr("TIMESTAMP_NTZ '0001-01-01'")), "1 hour"
    )
    blocks = hot_key_block(key, hot_keys(updates, key), hour)
    window_args = ([key], blocks, ["valid_from"])
    changes = (
        with_running_aggregates(
            versions, *window_args, prior=max_before(F.struct("valid_from", "state"))
        )
        .filter(~F.col("prior.state").eqNullSafe(F.col("state")))
        .drop("prior")
    )
    if blocks is not None:
        # Materialize because a block-wise running aggregate reads its input twice.
        changes = materialize(changes, "versions")
    periods = with_running_aggregates(
        changes,
        *window_args,
        earlier=sum_before(F.lit(1)),
        valid_to=min_after("valid_from")
    )
    return periods.select(
        key,
        (F.col("earlier") + 1).cast("int").alias("version_no"),
        "state.*",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def plays_as_of(events: DataFrame, song_history: DataFrame) -> DataFrame:
    """Join each play to its song's artist and genre as of the event time.

    ``reassigned`` is true when the song's current artist differs from the one at that time.
    """
    current_artists = song_history.filter("is_current").select(
        "song_id", F.col("artist_id").alias("current_artist_id")
    )
    versions = lookup(song_history, current_artists, "song_id").select(
        "song_id",
        "valid_from",
        "version_no",
        "artist_id",
        "genre",
        (F.col("artist_id") != F.col("current_artist_id")).alias("reassigned"),
    )
    plays = filter_plays(events).select("event_id", "song_id", "event_ts")
    attributed_plays = as_of_join(plays, versions, "song_id", "event_ts", "valid_from")
    return attributed_plays.fillna({"reassigned": False})


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the inserts, updates and deletes between two cleaned snapshots."""
    key, attrs = entity.key, entity.attributes

    def pack_attributes(snapshot: DataFrame, name: str) -> DataFrame:
        return snapshot.filter(F.col(key).isNotNull()).select(
            key, F.struct(*attrs).alias(name)
        )

    before, after = F.col("before"), F.col("after")
    change = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    diff_cols = concat_true_flags(
        {name: ~before[name].eqNullSafe(after[name]) for name in attrs}
    )
    return (
        pack_attributes(old_df, "before")
        .join(pack_attributes(new_df, "after"), key, "full")
        .filter(~before.eqNullSafe(after))
        .select(
            key,
            change.alias("change_type"),
            "after.*",
            F.when(change == "update", diff_cols).alias("changed_columns"),
        )
    )
