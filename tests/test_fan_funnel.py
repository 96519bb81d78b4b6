"""Test that listeners must reach the stages of an artist's fan funnel in order."""

from datetime import datetime, timedelta

from listenlake.reports.catalog import artist_fan_funnel
from listenlake.sources.tables import EVENT_SCHEMA
from tests.comparison import assert_same_rows, create_df

# Maps a listener's actions, with hour offsets from midnight on day one, to the number of stages reached.
JOURNEYS = {
    "like 1, skip 2": 0,
    "like 1, play 2, play 30": 1,
    "play 1, like 1, play 23": 2,
    "play 1, like 1, play 24": 3,
    "like 1, play 2, like 3, play 30": 3,
    "like 1, play 2, like 30, play 31": 2,
    "play 1, like 2, like 30, play 31": 3,
    "play 1, play 30, like 50, pause 80": 2,
}


def test_funnel_counts_stages_in_order_across_artist_songs(spark):
    events, songs = [], []
    for artist_id, journey in enumerate(JOURNEYS):
        for action, hour in map(str.split, journey.split(",")):
            event_id = len(events)
            event_ts = datetime(2025, 1, 1) + timedelta(hours=int(hour))
            events.append((event_id, event_ts, 1, event_id, action, 30))
            songs.append((event_id, artist_id))
    funnel_df = artist_fan_funnel(
        create_df(spark, events, EVENT_SCHEMA),
        create_df(spark, songs, "song_id long, artist_id long"),
    )
    expected = [
        (
            artist_id,
            1,
            int(num_stages >= 2),
            int(num_stages == 3),
            float(num_stages == 3),
        )
        for artist_id, num_stages in enumerate(JOURNEYS.values())
        if num_stages
    ]
    assert_same_rows(funnel_df, expected)
