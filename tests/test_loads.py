"""Tests for CSV ingestion. All rows are synthetic."""

import logging

import pytest
from listenlake.jobs.deliveries import DeliveryTable
from listenlake.operators.entities import ARTIST, SONG, USER
from listenlake.sources.tables import SCHEMAS
from tests.comparison import assert_same_rows, create_df

SONG_HEADER = "song_id,song_title,artist_id,genre,duration_sec"
EXPORTS = {
    ARTIST: "artist_id,artist_name,country,rating\n1, nan ,usa,4.5\n1,zed,usa,\nn/a,abe,uk,NaN\n",
    SONG: f"{SONG_HEADER}\n1,too brief,1,pop,12\n",
    USER: "user_id,name,age,country\n1,bo chen,30,uk\n1,bo chen,30,uk\n2,old,99,\n",
}


@pytest.fixture
def sources(tmp_path):
    for entity, text in EXPORTS.items():
        (tmp_path / f"{entity.plural}.csv").write_text(text)
    return {entity: str(tmp_path / f"{entity.plural}.csv") for entity in EXPORTS}


def test_keeps_latest_delivery_regardless_of_load_order_and_quarantines_invalid_lines(
    spark, tmp_path
):
    def create_delivery_df(file_name, *lines):
        rows = [
            (file_name, n, "songs", line)
            for n, line in enumerate([SONG_HEADER, *lines], 1)
        ]
        return create_df(spark, rows, SCHEMAS["csv_lines"])

    older_df = create_delivery_df(
        "a.csv", "1,old,1,pop,200", "2,kept,1,pop,200", "x,y,1,pop,200", "3,cut"
    )
    table = DeliveryTable(spark, SONG, str(tmp_path))
    table.load("b", create_delivery_df("b.csv", "1,new,1,pop,200"))
    table.load("a", older_df)
    table.load("a", older_df)
    assert_same_rows(
        table.read().select("song_id", "song_title"), [(1, "New"), (2, "Kept")]
    )
    assert_same_rows(
        spark.read.parquet(table.quarantine_path).drop("batch"),
        [
            ("a.csv", 4, "x,y,1,pop,200", "no_song_id,bad_title"),
            ("a.csv", 5, "3,cut", "ragged"),
        ],
    )
