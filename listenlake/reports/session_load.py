"""Session length and concurrency reports. Both expect one row per session."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenlake.functions.columns import most_frequent_value
from listenlake.functions.times import tumbling_window_start
from listenlake.operators.dimensions import with_user
from listenlake.operators.running import with_running_aggregates, sum_before
from listenlake.reports.activity import UNKNOWN_SEGMENT
from listenlake.sources.workspace import materialize


def session_length_percentiles(
    sessions: DataFrame, users: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of session length in whole seconds, per user segment.

    Percentiles are derived from a histogram whose size is bounded by the longest session rather
    than the number of sessions.
    """
    duration_sec = (F.col("session_end") - F.col("session_start")).cast("long")
    segment_window = Window.partitionBy("user_segment")

    def compute_percentile(percentile: int) -> Column:
        reaches_percentile = F.col("no_longer") * 100 >= F.col("sessions") * percentile
        return F.min(F.when(reaches_percentile, F.col("seconds"))).alias(
            f"p{percentile}_sec"
        )

    return (
        with_user(sessions, users, "user_segment", partitioned_by_user=True)
        .fillna({"user_segment": UNKNOWN_SEGMENT})
        .groupBy("user_segment", duration_sec.alias("seconds"))
        .count()
        .withColumn("sessions", F.sum("count").over(segment_window))
        .withColumn("no_longer", F.sum("count").over(segment_window.orderBy("seconds")))
        .groupBy("user_segment", "sessions")
        .agg(
            (F.sum(F.col("seconds") * F.col("count")) / F.col("sessions")).alias(
                "mean_sec"
            ),
            *map(compute_percentile, percentiles),
            F.max("seconds").alias("max_sec"),
        )
    )


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Compute each day's open session count, peak concurrency and earliest time of that peak.

    Uses a sweep line over session start and end times. A session that crosses midnight is reopened
    on the next day, so each day can be processed independently.
    """
    day = F.col("event_date")
    end_ts = F.col("session_end")

    def build_boundary(timestamp: Column, is_start: bool) -> Column:
        return F.struct(timestamp.alias("instant"), F.lit(is_start).alias("opens"))

    start_ts = F.greatest("session_start", day.cast("timestamp_ntz"))
    session_dates = F.sequence(F.to_date("session_start"), F.to_date(end_ts))
    boundary_counts = (
        sessions.withColumn("event_date", F.explode(session_dates))
        .select(
            day,
            F.inline(
                F.array(build_boundary(start_ts, True), build_boundary(end_ts, False))
            ),
        )
        .filter(F.to_date("instant") == day)
        .groupBy(day, "instant")
        .agg(
            F.count_if("opens").alias("opened"),
            F.count_if(~F.col("opens")).alias("closed"),
        )
    )
    running_counts = with_running_aggregates(
        materialize(boundary_counts, "session-instants"),
        ["event_date"],
        tumbling_window_start("instant", "5 minutes"),
        ["instant"],
        still_open=sum_before(F.col("opened") - F.col("closed")),
    )
    return (
        running_counts.withColumn("open", F.col("still_open") + F.col("opened"))
        .groupBy(day)
        .agg(
            F.sum("opened").alias("open_sessions"),
            F.max("open").alias("peak_sessions"),
            most_frequent_value("instant", "open").alias("peak_ts"),
        )
    )
