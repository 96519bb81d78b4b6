"""How likely a play is to be skipped, judged when it starts."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.models.training import is_before, predict_probability
from listenlake.operators.dimensions import hint_hash_join, with_song, with_user
from listenlake.operators.joins import lookup
from listenlake.operators.sequences import play_outcomes
from listenlake.sources.workspace import materialize

# The groups whose past skip rates describe a play.
CONTEXTS = {
    "user": ("user_id",),
    "taste": ("user_id", "genre"),
    "song": ("song_id",),
    "artist": ("artist_id",),
    "audience": ("user_segment", "length_category"),
}

# A group's rate is pulled toward the overall rate as if by this many average plays.
PRIOR_PLAYS = 8


def predict_skips(
    events: DataFrame,
    songs: DataFrame,
    users: DataFrame,
    start: date,
    fitting_days: int = 7,
) -> DataFrame:
    """Score the plays from ``start`` on, learning only from the events before it.

    A logistic regression weighs the past skip rates of the play's contexts. It is fitted on the
    last ``fitting_days`` with rates from the time before them, so no play sees its own outcome.
    """
    plays = materialize(
        play_outcomes(events)
        .transform(with_song, songs, "artist_id", "genre", "length_category")
        .transform(with_user, users, "user_segment")
        .select(
            "event_id",
            "event_ts",
            "skip_ts",
            *[
                F.xxhash64(F.lit(name), *keys).alias(name)
                for name, keys in CONTEXTS.items()
            ],
        ),
        "plays",
    )
    fitting_start = start - timedelta(fitting_days)
    training = _with_skip_rates(plays.filter(is_before(start)), fitting_start)
    scored = predict_probability(
        training.withColumn("label", _skipped_before(start)),
        _with_skip_rates(plays, start),
        [F.log(F.col(name) / (1 - F.col(name))) for name in CONTEXTS],
    )
    return scored.select(
        "event_id",
        F.col("skip_ts").isNotNull().alias("skipped"),
        F.col("probability").alias("skip_probability"),
    )


def _skipped_before(day: date) -> Column:
    return is_before(day, "skip_ts").eqNullSafe(True)


def _with_skip_rates(plays: DataFrame, day: date) -> DataFrame:
    """The plays from ``day`` on, each context replaced by its skip rate up to that day."""
    history = plays.filter(is_before(day)).withColumn("skipped", _skipped_before(day))
    overall = history.agg((F.count_if("skipped") + 1) / (F.count("*") + 2)).first()[0]
    rate = (F.count_if("skipped") + PRIOR_PLAYS * overall) / (
        F.count("*") + PRIOR_PLAYS
    )
    rates = materialize(
        history.unpivot("skipped", list(CONTEXTS), "context", "key")
        .groupBy("context", "key")
        .agg(rate.alias("rate")),
        "skip-rates",
    )
    rows = plays.filter(~is_before(day))
    for name, keys in CONTEXTS.items():
        known = rates.filter(F.col("context") == name).select(
            F.col("key").alias(name), "rate"
        )
        # Without an id a context has only a few groups, whose rates are left to be broadcast.
        if any(key.endswith("_id") for key in keys):
            known = hint_hash_join(known)
        rows = lookup(rows, known, name).withColumn(
            name, F.coalesce("rate", F.lit(overall))
        )
        rows = rows.drop("rate")
    return rows
