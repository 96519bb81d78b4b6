"""Audience reports: active users, retention, growth and listening behaviour.

Per-user window functions run over daily or weekly aggregates, never over raw events.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenlake.functions.columns import most_frequent_value
from listenlake.functions.measures import action_counts, is_action
from listenlake.functions.times import (
    MICROS_PER_SECOND,
    tumbling_window_start,
    micros_between,
    week_start,
)
from listenlake.operators.calendar import with_quiet_days
from listenlake.operators.dimensions import with_song
from listenlake.operators.events import event_date, max_date_subquery, filter_plays
from listenlake.operators.joins import lookup
from listenlake.operators.running import max_before, with_running_aggregates
from listenlake.operators.sessions import SESSION_GAP, session_slices
from listenlake.sources.workspace import materialize

ACTIVE_PERIODS = (1, 7, 28)


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact 1-, 7- and 28-day active users, new users and stickiness per day.

    Each active day emits a +1 delta for the user, and a -1 delta when the period expires or on
    their next active day, whichever is first. This turns the distinct counts into running sums.
    """
    active_cols = [f"active_{days}d" for days in ACTIVE_PERIODS]
    user_window = Window.partitionBy("user_id").orderBy("event_date")

    def build_delta(day: Column, is_new: Column, deltas: list[int]) -> Column:
        delta_cols = [
            F.lit(delta).alias(name) for name, delta in zip(active_cols, deltas)
        ]
        return F.struct(day.alias("event_date"), is_new.alias("is_new"), *delta_cols)

    entry_delta = build_delta(
        F.col("event_date"), F.col("is_new"), [1] * len(active_cols)
    )
    exit_deltas = [
        build_delta(
            F.least(F.date_add("event_date", days), "next_day"),
            F.lit(False),
            [-1 if period == days else 0 for period in ACTIVE_PERIODS],
        )
        for days in ACTIVE_PERIODS
    ]
    cumulative_window = Window.orderBy("event_date")
    return (
        events.select("user_id", event_date())
        .distinct()
        .withColumn("is_new", F.lag("event_date").over(user_window).isNull())
        .withColumn("next_day", F.lead("event_date").over(user_window))
        .select(F.inline(F.array(entry_delta, *exit_deltas)))
        .groupBy("event_date")
        .agg(
            *[F.sum(name).alias(name) for name in active_cols],
            F.count_if("is_new").alias("new_users"),
        )
        .transform(with_quiet_days)
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in active_cols}
        )
        .withColumn(
            "to_come", F.sum("active_1d").over(Window.orderBy(F.desc("event_date")))
        )
        .filter(F.col("to_come") > 0)
        .drop("to_come")
        .withColumn("stickiness", F.try_divide("active_1d", "active_28d"))
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    week_offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    active_users = F.zeroifnull(F.try_element_at("active", "week"))
    cohort_size = F.try_element_at("active", "cohort_week")
    cohort_counts = materialize(
        events.select("user_id", week_start("event_ts").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", "week")
        .count(),
        "cohort-weeks",
    )
    return (
        cohort_counts.groupBy("cohort_week")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week", "count"))).alias(
                "active"
            )
        )
        .withColumn("last_day", max_date_subquery(cohort_counts, "week"))
        .withColumn("week", F.explode(F.sequence("cohort_week", "last_day")))
        .filter(F.weekday("week") == 0)
        .select(
            "cohort_week",
            week_offset.alias("week_offset"),
            cohort_size.alias("cohort_size"),
            active_users.alias("active_users"),
            (active_users / cohort_size).alias("retention"),
        )
    )


def audience_growth(events: DataFrame) -> DataFrame:
    """Count active, new, retained, returning and lapsed users per week.

    Retained users were also active the previous week; lapsed users were active the previous week
    but not the current one.
    """
    user_window = Window.partitionBy("user_id").orderBy("week_start")
    days_since_active = F.datediff("week_start", F.lag("week_start").over(user_window))
    previous_active_users = F.lag("active_users", default=0).over(
        Window.orderBy("week_start")
    )
    return (
        events.select("user_id", week_start("event_ts").alias("week_start"))
        .distinct()
        .withColumn("days_since", days_since_active)
        .groupBy("week_start")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(F.col("days_since").isNull()).alias("new_users"),
            F.count_if(F.col("days_since") == 7).alias("retained_users"),
            F.count_if(F.col("days_since") > 7).alias("returning_users"),
        )
        .transform(with_quiet_days, "week_start")
        .filter(F.weekday("week_start") == 0)
        .withColumn("lapsed_users", previous_active_users - F.col("retained_users"))
    )


def listening_streaks(events: DataFrame) -> DataFrame:
    """Summarize each user's streaks of consecutive days with a play: count, longest and current."""
    day_number = F.row_number().over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    has_play = F.bool_or(is_action("play")).alias("played")
    user_days = materialize(
        events.groupBy("user_id", event_date()).agg(has_play), "user-days"
    )
    current_streak_days = F.when(
        F.col("last_day") == max_date_subquery(user_days), F.col("days")
    ).otherwise(0)
    return (
        user_days.filter("played")
        .withColumn("streak", F.date_sub("event_date", day_number))
        .groupBy("user_id", "streak")
        .agg(
            F.count("*").cast("int").alias("days"),
            F.min("event_date").alias("first_day"),
            F.max("event_date").alias("last_day"),
        )
        .withColumn("ongoing", current_streak_days)
        .groupBy("user_id")
        .agg(
            F.sum("days").cast("int").alias("active_days"),
            F.count("*").cast("int").alias("streak_count"),
            F.max("days").alias("longest_days"),
            most_frequent_value("first_day", "days").alias("longest_start"),
            F.max("ongoing").alias("current_days"),
        )
    )


def user_features(events: DataFrame, songs: DataFrame, users: DataFrame) -> DataFrame:
    """Build behavioural features for every user in the dimension, including those with no events."""
    count_cols = ["plays", "skips", "likes"]
    # Half-hour slices never cross midnight, so they can also be used to count active days.
    activity = materialize(
        session_slices(events, SESSION_GAP, *action_counts("play", "skip", "like"))
        .groupBy("user_id")
        .agg(
            F.max("session_no").alias("sessions"),
            F.count_distinct(F.to_date("slice")).alias("active_days"),
            *[F.sum(name).alias(name) for name in count_cols],
            F.to_date(F.max("last_ts")).alias("last_day"),
        ),
        "user-activity",
    )
    preferences = (
        with_song(filter_plays(events), songs, "artist_id", "genre", how="inner")
        .groupingSets(
            [["user_id", "artist_id"], ["user_id", "genre"]],
            "user_id",
            "artist_id",
            "genre",
        )
        .agg(F.count("*").alias("plays"))
        .groupBy("user_id")
        .agg(
            F.count("artist_id").alias("distinct_artists"),
            most_frequent_value("genre", "plays").alias("top_genre"),
        )
    )
    metric_cols = ["sessions", "active_days", *count_cols, "distinct_artists"]
    return (
        users.join(activity, "user_id", "left")
        .join(preferences, "user_id", "left")
        .select(
            "user_id",
            "user_segment",
            *[F.zeroifnull(name).alias(name) for name in metric_cols],
            "top_genre",
            F.try_divide("skips", "plays").alias("skip_rate"),
            F.datediff(max_date_subquery(activity, "last_day"), "last_day").alias(
                "idle_days"
            ),
        )
    )


def looping_listeners(
    events: DataFrame, min_plays: int = 30, min_percent: int = 80
) -> DataFrame:
    """Find user-days dominated by one heavily played song, with the median gap between its plays.

    The exact median keeps one counter per distinct gap. Gaps sum to at most a day, which bounds
    the state at about 400,000 counters regardless of the number of plays.
    """
    keys = ["user_id", "event_date", "song_id"]
    plays = filter_plays(events).select("user_id", event_date(), "song_id", "event_ts")
    song_plays = F.col("song_plays")
    looped_songs = (
        plays.groupBy(*keys)
        .count()
        .groupBy("user_id", "event_date")
        .agg(
            most_frequent_value("song_id", "count").alias("song_id"),
            F.max("count").alias("song_plays"),
            F.sum("count").alias("plays"),
        )
        .filter(
            (song_plays >= min_plays)
            & (song_plays * 100 >= F.col("plays") * min_percent)
        )
    )
    looped_plays = materialize(
        lookup(plays, looped_songs, keys, "inner"), "looped-plays"
    )
    time_bucket = tumbling_window_start("event_ts", "1 minute")
    gap_micros = micros_between("previous_ts", "event_ts")
    return (
        with_running_aggregates(
            looped_plays,
            keys,
            time_bucket,
            ["event_ts"],
            previous_ts=max_before("event_ts"),
        )
        .groupBy(*keys, "song_plays", "plays")
        .agg((F.median(gap_micros) / MICROS_PER_SECOND).alias("median_gap_sec"))
    )
