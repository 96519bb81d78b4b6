"""Small input tables with a high density of edge cases.

All data is synthetic, including the deliberately malformed CSV lines and messages.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from listenlake.sources.tables import SCHEMAS

# Activity starting on this date spans a month boundary and the start of daylight saving time.
START = datetime(2025, 2, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

MAX_BIGINT = 2**63 - 1
NAMES = [
    *[
        "mira vale",
        " MIRA  VALE ",
        "mira vales",
        "mira valet",
        "mira valets",
        "mria vale",
    ],
    *[
        "99 doors",
        "j.k. orin",
        "zoé lune",
        "nan",
        "\tNaN",
        "",
        " ",
        None,
        "★",
        "a\nb",
        'q"\\,x',
    ],
    *["ab" * 600, "ab" * 599 + "ac", "\xa0nbsp name", "Иван Петров"],
]
TITLES = [
    "night drive",
    " NIGHT  drive!",
    "ok",
    "a!",
    "a !",
    "",
    None,
    "nan",
    "(live) mix",
    "  é ",
]
GENRES = [
    "pop",
    " POP ",
    "rock",
    "hip-hop",
    "música latina",
    "jazz",
    " ",
    "",
    "nan",
    None,
]
COUNTRIES = [
    "india",
    " USA ",
    "us",
    "U.S.",
    "UK",
    "uk\t",
    "United Kingdom",
    "  ",
    "",
    None,
    "日本",
]
DURATIONS = [
    *[
        "200",
        "202",
        "204",
        "207",
        "149",
        "150",
        "240.9",
        "241",
        " 200 ",
        "+200",
        "61",
        "\t90\n",
    ],
    *["60", "60.9", "3:20", "2e2", "99999999999", "", None, "٢٠٠"],
]
ACTIONS = ["play"] * 9 + [
    " PLAY ",
    "skip",
    "skip",
    "Skip",
    "pause",
    "like",
    "like",
    "play\t",
    None,
]
EVENT_GAPS = [
    *[
        timedelta(0),
        timedelta(microseconds=1),
        timedelta(seconds=30),
        timedelta(minutes=5),
    ],
    *[timedelta(seconds=30, microseconds=1), timedelta(minutes=5, microseconds=1)],
    *[
        timedelta(seconds=100),
        timedelta(seconds=7, microseconds=999),
        timedelta(minutes=17),
    ],
    *[timedelta(minutes=30), timedelta(minutes=30, microseconds=1)],
]
INGESTION_DELAYS = [timedelta(0)] * 6 + [
    timedelta(minutes=-3),
    timedelta(minutes=10),
    timedelta(days=9),
]


def activity(rng: random.Random, spells: int = 260, days: int = 33) -> list[tuple]:
    """Generate listening events with timestamp ties, boundary gaps, retries, and user and song skew."""
    events = []
    for _ in range(spells):
        user_id = rng.choice(
            [1, 1, *[rng.randint(2, 14) for _ in range(3)], MAX_BIGINT]
        )
        day = rng.choice([d for d in range(days) if d not in (17, 18)])
        event_ts = START + timedelta(
            days=day, hours=rng.choice([0, 1, 2, 12, 23, 23]), minutes=30
        )
        song_id = 1
        for _ in range(rng.randint(1, 12)):
            song_id = rng.choice([song_id, 1, rng.randint(-1, 6), rng.randint(1, 45)])
            events.append((event_ts, user_id, song_id, rng.choice(ACTIONS)))
            event_ts += rng.choice(EVENT_GAPS)
    for user_id, gap_sec in ((20, 0), (21, 61.5), (22, 1400)):
        start = START + timedelta(days=days - 8)
        events += [
            (start + timedelta(seconds=gap_sec * n), user_id, 2, "play")
            for n in range(70)
        ]
    rows = []
    for event_id, (event_ts, user_id, song_id, action) in zip(
        rng.sample(range(10**5), len(events)), events
    ):
        listened_sec = rng.choice([None, 0, -5, 30, 120, 200, 2**31 - 1])
        row = (
            event_id,
            event_ts,
            user_id,
            song_id,
            action,
            listened_sec,
            event_ts + rng.choice(INGESTION_DELAYS),
        )
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(row)
        if rng.random() < 0.1:
            retry_ts = event_ts + rng.choice(
                [timedelta(0), timedelta(minutes=20), timedelta(days=1)]
            )
            arrival_ts = event_ts + rng.choice(INGESTION_DELAYS)
            rows.append(
                (
                    event_id,
                    retry_ts,
                    rng.choice([user_id, 3]),
                    song_id,
                    "play",
                    7,
                    arrival_ts,
                )
            )
        if rng.random() < 0.05:
            null_index = rng.randrange(4)
            rows.append((*row[:null_index], None, *row[null_index + 1 :]))
    max_arrival_ts = START + timedelta(days=days + 1)
    return [(*row[:-1], min(row[-1], max_arrival_ts)) for row in rows]


def _generate_artist(rng: random.Random) -> tuple:
    artist_id = rng.choice(
        [rng.randint(-1, 40), rng.randint(1, 40), rng.choice([None, MAX_BIGINT, 2])]
    )
    return artist_id, rng.choice(NAMES), rng.choice(COUNTRIES)


def _generate_song(rng: random.Random) -> tuple:
    song_id = rng.choice(
        [rng.randint(-1, 40), rng.randint(1, 40), rng.choice([None, MAX_BIGINT, 1])]
    )
    artist_id = rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 77, 0, None])
    return (
        song_id,
        rng.choice(TITLES),
        artist_id,
        rng.choice(GENRES),
        rng.choice(DURATIONS),
    )


def _generate_user(rng: random.Random) -> tuple:
    age = rng.choice([12, 13, 17, 18, 40, 41, 60, 61, 85, 86, -1, None])
    user_id = rng.choice(
        [rng.randint(1, 22), rng.randint(1, 22), rng.choice([None, MAX_BIGINT])]
    )
    return (
        user_id,
        rng.choice([*NAMES, " di fox", "eli van gor"]),
        age,
        rng.choice(COUNTRIES),
    )


def _generate_updates(rng: random.Random, records: list[tuple]) -> list[tuple]:
    offsets = [
        timedelta(days=days, minutes=m) for days in (0, 9, 25) for m in (30, 35, 60)
    ]
    update_times = [None] + [START + offset for offset in offsets]
    return [
        (*record, rng.choice(update_times), START + timedelta(days=rng.randrange(33)))
        for record in records * 2
    ]


def _build_csv_lines() -> list[tuple]:
    files = {
        ("songs_a.csv", "songs"): [
            "song_id,song_title,artist_id,genre,duration_sec",
            '007,"night, \\"drive\\" \\\\",1.9, pop ,200',
            "7,again,2,,240.9",
            "",
            "8,short line",
            "9,long,1,pop,200,surplus",
            "n/a,no id,1,pop,200",
            "99999999999999999999,huge id,1,pop,200",
            '10,"",0,"",60',
            "11,#hash,3,rock,61",
        ],
        ("songs_b.csv", "songs"): [
            "duration_sec,rating,artist_id,song_title,song_id",
            "300,NaN,5,later file, 7 ",
            "30,1e3,5,too brief,11",
        ],
        ("songs_c.csv", "songs"): ["song_id,song_title"],
        ("songs_d.csv", "songs"): ["", "1,under an empty header,1,pop,200"],
        ("users_a.csv", "users"): [
            'remark,"user_id",name,age,country,,since_year',
            ",1, ada ,12.7,  ,x,1999",
            "a=b,3000000000,,3000000000,uk",
            " ",
            'r,-4,"x,y",+20,us,,2001,surplus',
        ],
        ("users_b.csv", "users"): ["name,Age", "bo,33"],
        ("artists_a.csv", "artists"): [
            "a,b,c,d,e,f,g",
            "-2147483648,2147483648,9223372036854775808, 1,.5,,1",
            "+007,1,1,NaN,1.e-3,,0x1F",
        ],
    }
    lines = [
        (file_name, line_number, entity, text)
        for (file_name, entity), file_lines in files.items()
        for line_number, text in enumerate(file_lines, 1)
    ]
    return lines + [
        ("users_c.csv", 2, "users", "1,no header"),
        ("users_b.csv", 9, "songs", "cy,"),
    ]


def _generate_messages(rng: random.Random) -> list[tuple]:
    def fuzz_number(value):
        return rng.choice([value] * 12 + [None, 1.0, "1", True, [1], 2**63, MAX_BIGINT])

    def fuzz_timestamp():
        valid = [
            "2025-03-09T02:30:00Z",
            "2025-03-09T02:30:00.123456-05:00",
            "2025-01-01T00:00:00+05",
        ]
        invalid = ["2025-01-01T00:00:00", "2025-02-30T00:00:00Z", "soon", 5, None]
        return rng.choice(valid * 3 + invalid)

    payloads = []
    for index in range(150):
        song_id, title, artist_id, genre, duration = _generate_song(rng)
        body = {
            "event_id": fuzz_number(index),
            "user_id": fuzz_number(7),
            "song_id": fuzz_number(song_id),
            "artist_id": fuzz_number(artist_id),
            "event_ts": fuzz_timestamp(),
            "updated_at": fuzz_timestamp(),
            "action": rng.choice([*ACTIONS, 3, ["play"]]),
            "listened_sec": fuzz_number(30),
            "song_title": title,
            "genre": genre,
            "duration_sec": rng.choice([duration, 200, 180.5]),
            "client": {"event_id": -1},
        }
        fields = rng.sample(list(body), len(body) - 1)
        indent = rng.choice([None, 1])
        payloads.append(
            json.dumps({name: body[name] for name in fields}, indent=indent)
        )
    valid_json = payloads[0]
    payloads += [
        None,
        "",
        "{}",
        "null",
        "42",
        f"[{valid_json}]",
        valid_json[:-1],
        f"{valid_json} x",
        valid_json * 2,
    ]
    topics = (
        ["user_activity"] * 4
        + ["song_metadata"] * 3
        + ["artist_metadata", "User_Activity"]
    )
    return [
        (index, rng.choice(topics), START + timedelta(hours=index // 3), payload)
        for index, payload in enumerate(payloads + payloads[-9:] * 2)
    ]


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)

    def generate_with_duplicates(row_factory, count: int) -> list[tuple]:
        rows = [row_factory(rng) for _ in range(count)]
        return rows + rows[:10]

    return {
        "raw_artists": generate_with_duplicates(_generate_artist, 80),
        "raw_songs": generate_with_duplicates(_generate_song, 300),
        "raw_users": generate_with_duplicates(_generate_user, 50),
        "csv_lines": _build_csv_lines(),
        "user_activity": activity(rng),
        "song_metadata": _generate_updates(
            rng, generate_with_duplicates(_generate_song, 200)
        ),
        "artist_metadata": _generate_updates(
            rng, generate_with_duplicates(_generate_artist, 40)
        ),
        "topic_messages": _generate_messages(rng),
    }


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the schema of the input table ``name``."""
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to ``output_dir``; any missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)
