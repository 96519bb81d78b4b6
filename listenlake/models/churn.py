"""Churn prediction for recently active listeners."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.models.training import predict_probability
from listenlake.operators.dimensions import with_user
from listenlake.operators.events import event_date
from listenlake.sources.workspace import materialize

HORIZON_DAYS = 14
RECENT_DAYS = 28


def get_active_user_days(events: DataFrame) -> DataFrame:
    """Return one row per user and active date, the only event history the model needs."""
    return events.select("user_id", event_date()).distinct()


def predict_churn(
    user_days: DataFrame,
    users: DataFrame,
    start: date,
    horizon_days: int = HORIZON_DAYS,
    num_training_dates: int = 8,
) -> DataFrame:
    """Predict the churn probability of users active in the four weeks before ``start``.

    Churn means no activity for ``horizon_days`` from the snapshot date. The model is trained on
    ``num_training_dates`` earlier weekly snapshots whose labels are known by ``start``. This bounds
    the labelled rows per user, while each row's features cover the user's full history before its
    snapshot date. ``churned`` is the actual outcome observed in ``user_days``.
    """
    training_dates = [
        start - timedelta(horizon_days, weeks=n) for n in range(num_training_dates)
    ]
    days_ago = F.datediff("asked_on", "event_date")
    is_before_snapshot = days_ago >= 1
    snapshots = materialize(
        user_days.withColumn("asked_on", F.explode(F.lit([start, *training_dates])))
        .filter(days_ago > -horizon_days)
        .groupBy("user_id", "asked_on")
        .agg(
            F.min(F.when(is_before_snapshot, days_ago)).alias("idle_days"),
            F.max(days_ago).alias("seen_since"),
            F.count_if(is_before_snapshot).alias("active_days"),
            F.count_if(days_ago.between(1, RECENT_DAYS)).alias("recent_days"),
            F.bool_and(is_before_snapshot).alias("label"),
        )
        .filter(F.col("recent_days") > 0)
        .transform(with_user, users, "age"),
        "churn-snapshots",
    )
    idle_days = F.col("idle_days")
    # Inactivity is a stronger churn signal for users who previously listened regularly.
    activity_rate = F.col("active_days") / (F.col("seen_since") - idle_days + 7)
    log_counts = [F.log(name) for name in ("idle_days", "recent_days", "active_days")]
    predictions = predict_probability(
        snapshots.filter(F.col("asked_on") < F.lit(start)),
        snapshots.filter(F.col("asked_on") == F.lit(start)),
        [*log_counts, (idle_days - 1) * activity_rate, F.col("age").isNull()],
    )
    return predictions.select(
        "user_id",
        F.col("label").alias("churned"),
        F.col("probability").alias("churn_probability"),
    )
