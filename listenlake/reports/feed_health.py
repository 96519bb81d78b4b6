"""Feed monitoring: volume anomalies, late events, duplicate deliveries and schema drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenlake.functions.json_fields import get_json_type, parse_json_map
from listenlake.functions.measures import ACTIONS, is_action
from listenlake.functions.times import tumbling_window_start, interval
from listenlake.operators.calendar import with_quiet_days
from listenlake.operators.events import event_date
from listenlake.operators.joins import lookup
from listenlake.operators.running import max_before, with_running_aggregates

# Watermark delays evaluated by the audits.
CANDIDATE_DELAYS_MINUTES = (10, 60, 360, 1440)


def daily_volume_anomalies(
    events: DataFrame, days: int = 14, sigmas: float = 3.0
) -> DataFrame:
    """Count daily events per action and flag outliers against the preceding ``days`` days."""
    baseline_window = (
        Window.partitionBy("action").orderBy("event_date").rowsBetween(-days, -1)
    )
    has_baseline = F.count("*").over(baseline_window) == days
    deviation = F.abs(F.col("event_count") - F.col("baseline_mean"))
    return (
        events.groupBy(event_date())
        .agg(*[F.count_if(is_action(action)).alias(action) for action in ACTIONS])
        .transform(with_quiet_days)
        .unpivot("event_date", list(ACTIONS), "action", "event_count")
        .withColumn(
            "baseline_mean",
            F.when(has_baseline, F.avg("event_count").over(baseline_window)),
        )
        .withColumn(
            "baseline_stddev",
            F.when(has_baseline, F.stddev("event_count").over(baseline_window)),
        )
        .withColumn(
            "is_anomaly",
            (deviation > sigmas * F.col("baseline_stddev")).eqNullSafe(True),
        )
    )


def late_event_audit(
    deliveries: DataFrame, delays_minutes: Sequence[int] = CANDIDATE_DELAYS_MINUTES
) -> DataFrame:
    """Count the rows each candidate watermark delay would treat as late, per arrival date.

    A row is late if its event time is more than the delay behind the maximum event time of rows
    received strictly earlier.
    """
    arrivals = deliveries.groupBy("received_at").agg(F.max("event_ts").alias("newest"))
    time_bucket = tumbling_window_start("received_at", "10 minutes")
    high_water_marks = with_running_aggregates(
        arrivals, [], time_bucket, ["received_at"], high_water=max_before("newest")
    )
    lags = lookup(
        deliveries.select("received_at", "event_ts"), high_water_marks, "received_at"
    ).select(
        F.to_date("received_at").alias("received_date"),
        (F.col("high_water") - F.col("event_ts")).alias("lag"),
    )
    return _late_rates_by_delay(lags, delays_minutes, "deliveries", F.count("*"))


def redelivery_audit(
    deliveries: DataFrame, delays_minutes: Sequence[int] = CANDIDATE_DELAYS_MINUTES
) -> DataFrame:
    """Count the duplicates missed if deduplication state expired after each candidate delay.

    A duplicate is late if it arrives more than the delay after the first delivery of its event id.
    It is attributed to the date of that first delivery.
    """
    arrivals = deliveries.select("event_id", "received_at")
    duplicate_ids = (
        arrivals.groupBy("event_id")
        .agg(F.min("received_at").alias("first_received"), F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
    )
    lags = lookup(arrivals, duplicate_ids, "event_id", "inner").select(
        "event_id",
        F.to_date("first_received").alias("received_date"),
        (F.col("received_at") - F.col("first_received")).alias("lag"),
    )
    duplicate_count = F.count("*") - F.count_distinct("event_id")
    return _late_rates_by_delay(lags, delays_minutes, "repeats", duplicate_count)


def _late_rates_by_delay(
    lags: DataFrame, delays_minutes: Sequence[int], total_name: str, total_expr: Column
) -> DataFrame:
    """Compute the count and share of rows whose ``lag`` exceeds each delay, per ``received_date``."""
    delay_stats = [
        F.struct(
            F.lit(minutes).alias("delay_minutes"),
            total_expr.alias(total_name),
            F.count_if(F.col("lag") > interval(f"{minutes} minutes")).alias(
                "late_rows"
            ),
        )
        for minutes in delays_minutes
    ]
    return (
        lags.groupBy("received_date")
        .agg(F.array(*delay_stats).alias("outcomes"))
        .select("received_date", F.inline("outcomes"))
        .withColumn("late_share", F.col("late_rows") / F.col(total_name))
    )


def profile_message_fields(messages: DataFrame) -> DataFrame:
    """Compute message counts and first/last seen times per topic, top-level field and JSON type.

    When a producer adds a field or changes its type, a row appears with a recent ``first_seen``.
    Messages that are not a single JSON object with unique field names are excluded.
    """
    json_fields = F.explode_outer(parse_json_map(F.col("value"))).alias(
        "field", "content"
    )
    return (
        messages.select("topic", "received_at", json_fields)
        .filter(F.col("field").isNotNull())
        .groupBy("topic", "field", get_json_type(F.col("content")).alias("kind"))
        .agg(
            F.count("*").alias("messages"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
