"""Evaluate the models against simple baselines on a holdout period and check for data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import fmean

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from listenlake.models import churn, embeddings, forecast, genres, segments, skips
from listenlake.models.kmeans import k_means
from listenlake.models.training import is_before, predict_probability
from listenlake.plans import models
from listenlake.plans.inputs import Inputs
from listenlake.sources.tables import EVENT_SCHEMA
from tests.comparison import assert_same_rows, create_df, sql_rows
from tests.work import PlanLog


def compute_roc_auc(scores, labels) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_recommendations_are_unplayed_complete_and_beat_popularity_baseline(
    spark, data_dir
):
    train_songs = defaultdict(set)
    holdout_songs = defaultdict(set)
    for user, song, is_holdout in sql_rows(data_dir, models.PLAYS_AROUND_HOLD_OUT_SQL):
        (holdout_songs if is_holdout else train_songs)[user].add(song)
    listener_counts = Counter(song for songs in train_songs.values() for song in songs)
    songs_by_popularity = sorted(
        listener_counts, key=lambda song: (-listener_counts[song], song)
    )
    recommendations = defaultdict(list)
    for user, *entry in sorted(models.recommend_songs(spark, data_dir).collect()):
        recommendations[user].append(entry)
    assert recommendations.keys() <= train_songs.keys()
    hits = baseline_hits = 0
    for user, played_songs in train_songs.items():
        candidates = [song for song in songs_by_popularity if song not in played_songs]
        ranks, songs, scores = (
            [entry[n] for entry in recommendations[user]] for n in range(3)
        )
        assert ranks == list(range(1, len(candidates[:10]) + 1))
        assert len(set(songs)) == len(songs) and set(songs) <= set(candidates)
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        hits += len(holdout_songs[user] & set(songs))
        baseline_hits += len(holdout_songs[user] & set(candidates[:10]))
    assert len(train_songs) < 300 or hits >= 1.5 * baseline_hits


def test_skip_predictions_are_calibrated_and_meet_user_skip_rate_baseline(
    spark, data_dir
):
    ids, labels, baseline = zip(*sql_rows(data_dir, models.SKIP_RATE_BASELINE_SQL))
    actual_ids, actual_labels, scores = zip(
        *sorted(models.predict_skips(spark, data_dir).collect())
    )
    assert (actual_ids, actual_labels) == (ids, labels)
    assert all(0 <= score <= 1 for score in scores)
    if len(ids) >= 1000:
        assert compute_roc_auc(scores, labels) >= compute_roc_auc(baseline, labels)
        assert abs(fmean(scores) - fmean(labels)) <= 0.05


def test_churn_auc_is_within_tolerance_of_recency_baseline(spark, data_dir):
    users, labels, baseline = zip(
        *sql_rows(data_dir, models.CHURN_RECENCY_BASELINE_SQL)
    )
    predictions = sorted(models.predict_churn(spark, data_dir).collect())
    actual_users, actual_labels, scores = zip(*predictions)
    assert (actual_users, actual_labels) == (users, labels)
    assert all(0 <= score <= 1 for score in scores)
    if len(users) >= 300:
        assert (
            compute_roc_auc(scores, labels) >= compute_roc_auc(baseline, labels) - 0.02
        )


def test_listener_clusters_are_compact_with_exact_centroid_distances(spark, data_dir):
    plays = pd.DataFrame(
        sql_rows(data_dir, models.PLAYED_GENRES_SQL), columns=["user", "genre"]
    )
    counts = pd.crosstab(plays.user, plays.genre)
    counts = counts[counts.sum(axis=1) >= 10]
    shares = counts.div(counts.sum(axis=1), axis=0)
    users, totals, clusters, distances = map(
        np.array, zip(*sorted(models.cluster_listeners(spark, data_dir).collect()))
    )
    assert list(users) == list(counts.index) and list(totals) == list(
        counts.sum(axis=1)
    )
    assert set(clusters) <= set(range(8))

    def compute_centroid_distances(labels):
        return np.linalg.norm(shares - shares.groupby(labels).transform("mean"), axis=1)

    assert np.allclose(distances, compute_centroid_distances(clusters), atol=1e-9)
    centroids = shares.groupby(clusters).mean().to_numpy()
    min_distances = np.linalg.norm(shares.to_numpy()[:, None] - centroids, axis=2).min(
        axis=1
    )
    assert (distances <= min_distances + 1e-9).mean() >= 0.95
    top_genre_by_user = shares[sorted(plays.genre.value_counts().index[:8])].idxmax(
        axis=1
    )
    baseline_inertia = (compute_centroid_distances(top_genre_by_user) ** 2).sum()
    assert (distances**2).sum() <= baseline_inertia


def test_listener_clustering_supports_high_genre_cardinality(spark):
    ids = range(120)
    songs_df = create_df(
        spark, [(n, f"genre {n}") for n in ids], "song_id bigint, genre string"
    )
    plays = [(user, song, "play") for user in ids for song in [user % 2] * 9 + [user]]
    events_df = create_df(spark, plays, "user_id bigint, song_id bigint, action string")
    assignments = segments.cluster_listeners(events_df, songs_df, k=2).collect()
    assert len(assignments) == len(ids) and all(
        0 < row.distance < 0.11 for row in assignments
    )
    assert len({(row.user_id % 2, row.cluster_id) for row in assignments}) == 2


def test_rare_genres_separate_listener_clusters(spark):
    songs_df = create_df(
        spark, [(n, f"genre {n}") for n in range(112)], "song_id bigint, genre string"
    )
    plays = [(user, song, "play") for user in range(40) for song in range(110)]
    plays += [(100 + user, 110 + user % 2, "play") for user in range(6)] * 10
    events_df = create_df(spark, plays, "user_id bigint, song_id bigint, action string")
    assignments = segments.cluster_listeners(events_df, songs_df, k=3).collect()
    assert len(assignments) == 46 and max(row.distance for row in assignments) < 1e-6


def test_k_means_recovers_clusters_missing_from_initialization(spark):
    corners = [(0, 0), (0, 9), (9, 0), (9, 9)]
    points = [(x + step / 10, y + 0.0) for x, y in corners for step in range(5)]
    rows = [
        (n, *coordinate)
        for n, point in enumerate(points)
        for coordinate in zip("xy", point)
    ]
    points_df = create_df(spark, rows, "id int, axis string, value double")
    initial_df = points_df.select("id", F.lit(0).alias("cluster_id")).distinct()
    assignments = {
        (row.id // 5, row.cluster_id)
        for row in k_means(points_df, initial_df, 4).collect()
    }
    assert sorted(cluster for _, cluster in assignments) == [0, 1, 2, 3]


def test_genre_inference_meets_artist_majority_genre_baseline(spark, data_dir):
    songs = sql_rows(data_dir, models.KNOWN_GENRES_SQL)
    predictions = models.infer_missing_genres(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in predictions], [row[:2] for row in songs])
    labeled = [(genre, artist) for _, genre, artist in songs if genre is not None]
    genre_counts = Counter(genre for genre, _ in labeled)
    counts_by_artist = defaultdict(Counter)
    for genre, artist in labeled:
        counts_by_artist[artist][genre] += 1
    assert all(
        row.predicted_genre in genre_counts and 0 <= row.confidence <= 1
        for row in predictions
    )

    def predict_majority_genre(held_out_genre, artist):
        votes = counts_by_artist[artist] - Counter([held_out_genre]) or genre_counts
        return min(votes, key=lambda name: (-votes[name], name))

    baseline_correct = sum(
        predict_majority_genre(genre, artist) == genre for genre, artist in labeled
    )
    model_correct = sum(row.predicted_genre == row.known_genre for row in predictions)
    assert len(labeled) < 1000 or model_correct >= baseline_correct


def test_genre_inference_has_no_target_leakage(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)

    def predict_with_genre(genre_col):
        songs_df = inputs.songs.withColumn("genre", genre_col)
        return (
            genres.infer_genres(songs_df, inputs.events)
            .where("song_id = 2")
            .drop("known_genre")
        )

    is_target = F.col("song_id") == 2
    as_pop, unlabeled = (
        F.when(is_target, label).otherwise(F.col("genre")) for label in ("Pop", None)
    )
    assert_same_rows(predict_with_genre(as_pop), predict_with_genre(unlabeled))
    assert_same_rows(predict_with_genre(F.when(is_target, "Pop")), [(2, None, 0.0)])


def test_forecast_error_is_within_tolerance_of_seasonal_naive_baseline(spark, data_dir):
    forecasts = models.forecast_genre_plays(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in forecasts],
        sql_rows(data_dir, models.LAST_WEEK_BASELINE_SQL),
    )
    actual, baseline, predicted = np.array([row[2:] for row in forecasts]).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    error = abs(predicted - actual).sum()
    baseline_error = abs(baseline - actual).sum()
    assert actual.sum() < 3000 or error <= 1.3 * baseline_error


def test_predictions_have_no_leakage_from_holdout_period(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    cutoff = date(2025, 3, 10)
    events_df = inputs.events
    songs_df = inputs.songs
    users_df = inputs.users
    pre_cutoff_df = events_df.where(is_before(cutoff))
    no_holdout_skips_df = events_df.where(
        is_before(cutoff) | (F.col("action") != "skip")
    )

    def forecast_from(history_df):
        return forecast.forecast_genre_plays(
            forecast.count_daily_genre_plays(history_df, songs_df), cutoff
        )

    for predict, filtered_df, label_col in (
        (
            lambda df: skips.predict_skips(df, songs_df, users_df, cutoff),
            no_holdout_skips_df,
            "skipped",
        ),
        (forecast_from, pre_cutoff_df, "actual_plays"),
    ):
        assert_same_rows(
            predict(filtered_df).drop(label_col), predict(events_df).drop(label_col)
        )


def test_churn_model_uses_full_history_and_ignores_data_after_cutoff(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    cutoff = date(2025, 1, 22)
    active_days_df = churn.get_active_user_days(inputs.events)

    def score_users(user_days_df) -> dict[int, float]:
        return dict(
            churn.predict_churn(user_days_df, inputs.users, cutoff)
            .drop("churned")
            .collect()
        )

    scores = score_users(active_days_df)
    assert min(scores.values()) < 0.2 and max(scores.values()) > 0.6
    assert score_users(
        active_days_df.where(is_before(cutoff, "event_date"))
    ) == pytest.approx(scores, abs=1e-6)
    riskiest_user = max(scores, key=scores.get)
    last_year_rows = [
        (riskiest_user, cutoff - timedelta(days_ago)) for days_ago in range(200, 300)
    ]
    extended_scores = score_users(
        active_days_df.union(
            create_df(spark, last_year_rows, "user_id bigint, event_date date")
        )
    )
    assert extended_scores[riskiest_user] != pytest.approx(
        scores[riskiest_user], abs=1e-3
    )


def test_regression_handles_any_training_set_size(spark):
    scoring_df = create_df(spark, [(-1.0,), (1.0,)], "x double")

    def score_positive_example(num_pairs: int) -> float:
        training_df = create_df(
            spark, [(-1.0, False), (1.0, True)] * num_pairs, "x double, label boolean"
        )
        return (
            predict_probability(training_df, scoring_df, [F.col("x")])
            .where("x > 0")
            .first()
            .probability
        )

    prior, *scores = map(score_positive_example, (0, 1, 9, 10, 200))
    assert (
        prior == pytest.approx(0.5)
        and prior < scores[0] < scores[1] < scores[2] < scores[3] < 1
    )
    assert scores[2] - scores[1] < 0.02


def test_predictions_work_in_session_with_observed_metrics(spark):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    examples_df = session.range(4).selectExpr("id AS x", "id > 1 AS label")
    predictions = predict_probability(examples_df, examples_df, [F.col("x")]).collect()
    assert all((row.probability > 0.5) == row.label for row in predictions)


def test_forecast_learns_weekly_seasonality_from_older_history(spark):
    cutoff = date(2025, 6, 2)

    def forecast_monday_plays(history_weeks: int) -> float:
        """Forecast from a history in which Mondays had twice the plays until nine weeks ago."""
        day_offsets = range(1, 7 * history_weeks + 1)
        rows = [
            ("Pop", cutoff - timedelta(n), 200 if n % 7 == 0 and n > 63 else 100)
            for n in day_offsets
        ]
        history_df = create_df(
            spark, rows, "genre string, event_date date, plays bigint"
        )
        return (
            forecast.forecast_genre_plays(history_df, cutoff)
            .orderBy("event_date")
            .first()[-1]
        )

    assert forecast_monday_plays(9) == pytest.approx(100) and forecast_monday_plays(
        20
    ) == pytest.approx(200)


def create_song_transition_events(spark, song_sequences):
    """Create play events with one user per song sequence."""
    noon = datetime(2025, 1, 1, 12)
    rows = [
        (10 * user + n, noon + timedelta(minutes=n), user, song, "play", 30)
        for user, songs in enumerate(song_sequences)
        for n, song in enumerate(songs)
    ]
    return create_df(spark, rows, EVENT_SCHEMA)


def test_genre_inference_considers_artists_rarest_genre(spark):
    labels = [*"AABBCCDD", "E"]
    rows = [
        (0, 1, None),
        *[(1 + n, 1, label) for n, label in enumerate(labels)],
        (99, 2, "E"),
    ]
    songs_df = create_df(spark, rows, "song_id bigint, artist_id bigint, genre string")
    predictions_df = genres.infer_genres(
        songs_df, create_song_transition_events(spark, [(0, 99)])
    )
    assert predictions_df.where("song_id = 0").first().predicted_genre == "E"


def test_embedding_nearest_neighbors_share_genre(spark, data_dir):
    songs = sql_rows(data_dir, models.PLAYED_SONGS_SQL)
    embedding_rows = sorted(models.song_embeddings(spark, data_dir).collect())
    assert [row[:2] for row in embedding_rows] == [row[:2] for row in songs]
    vectors = np.array([row.embedding for row in embedding_rows])
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1, atol=1e-4)
    # Genres are not used in training, so they provide an independent evaluation of the embeddings.
    eval_indices = [
        n for n, (_, plays, genre) in enumerate(songs) if plays >= 10 and genre
    ]
    labels = np.array([songs[n][2] for n in eval_indices])
    neighbors = (
        vectors[eval_indices] @ vectors[eval_indices].T - 2 * np.eye(len(eval_indices))
    ).argmax(axis=1)
    random_baseline = (labels[:, None] == labels).mean()
    assert (
        len(eval_indices) < 300
        or (labels[neighbors] == labels).mean() >= 2 * random_baseline
    )


def test_embeddings_shuffle_raw_activity_once_without_materializing_events(
    spark, odd_dir
):
    log = PlanLog(spark)
    models.song_embeddings(spark, odd_dir)
    (scan_plan,) = [plan for plan in log.new_plans() if "event_id" in plan]
    assert "ReusedExchange" in scan_plan


def test_embeddings_are_independent_of_song_block_size(spark, odd_dir, monkeypatch):
    def collect_embeddings() -> list:
        return [
            row.embedding
            for row in sorted(models.song_embeddings(spark, odd_dir).collect())
        ]

    large_block_embeddings = collect_embeddings()
    monkeypatch.setattr(embeddings, "CORES_PER_SONG_BLOCK", 1)
    assert np.allclose(large_block_embeddings, collect_embeddings(), atol=1e-4)
