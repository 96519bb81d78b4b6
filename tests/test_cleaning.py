"""Test boundary cases of the cleaning rules. All names and titles are synthetic."""

from listenlake.operators import cleaning
from listenlake.sources.tables import read_table
from tests.comparison import assert_same_rows, create_df

ARTISTS_SCHEMA = "artist_id string, artist_name string, country string"
SONGS_SCHEMA = "song_id string, song_title string, artist_id string, genre string, duration_sec string"
USERS_SCHEMA_TEMPLATE = "name string, age {}, country string"


def test_clean_artists(any_mode):
    cases = [
        (("1", " mira  VALE ", " usa "), (1, "Mira  Vale", "United States")),
        (("2", "rx/tx", "UK"), (2, "Rxtx", "United Kingdom")),
        (("3", "zoé lune", "France"), (3, "Zo Lune", "Other")),
        (("4", "99 doors", None), (4, " Doors", "Other")),
        (("5", "j.k. orin", "U.S."), (5, "J.k. Orin", "Other")),
        (("6", "123", "INDIA"), (6, "", "India")),
        (("7", None, "us"), (7, None, "United States")),
        (("8", "\tnan", "uk\t"), (8, "\tnan", "Other")),
        (
            ("5000000000", "big", "united kingdom"),
            (5_000_000_000, "Big", "United Kingdom"),
        ),
        (("9", "abe", "uk"), (9, "Abe", "United Kingdom")),
        (("09", "bea", "uk"), None),
        (("9", None, "india"), None),
        *[((invalid_id, "any", "uk"), None) for invalid_id in ("0", "-1", None, "abc")],
    ]
    raw_df = create_df(any_mode, [row for row, _ in cases], ARTISTS_SCHEMA)
    assert_same_rows(cleaning.clean_artists(raw_df), [row for _, row in cases if row])


def test_clean_songs(any_mode):
    cases = [
        (
            ("1", " night drive ", "1", " POP ", "61"),
            (1, "Night Drive", 1, "Pop", 61, "Short"),
        ),
        (
            ("2", "don't wait!", "1", "hip-hop", "149"),
            (2, "Dont Wait", 1, "Hip-hop", 149, "Short"),
        ),
        (
            ("3", "(live) mix", "2", "r&b", "150"),
            (3, "live Mix", 2, "R&b", 150, "Standard"),
        ),
        (("4", "ok", "2", None, "240.9"), (4, "Ok", 2, None, 240, "Standard")),
        (("5", "a !", "999", "jazz", " +241 "), (5, "A ", 999, "Jazz", 241, "Long")),
        (("-6", "minus", "1", "pop", "200"), (-6, "Minus", 1, "Pop", 200, "Standard")),
        (
            (None, "no id", "1", "pop", "200"),
            (None, "No Id", 1, "Pop", 200, "Standard"),
        ),
        (("abc", "no id", "1", "pop", "200"), None),
        (("7", "twin", "1", "pop", "30"), None),
        (("7", "twin", "1", "pop", "200"), (7, "Twin", 1, "Pop", 200, "Standard")),
        *[(("8", title, "1", "pop", "200"), None) for title in ("a!", None)],
        *[
            (("9", "brief", "1", "pop", duration), None)
            for duration in ("60", "60.9", None, "3:20", "2e2")
        ],
        *[
            (("10", "nobody", artist_id, "pop", "200"), None)
            for artist_id in ("0", None)
        ],
    ]
    raw_df = create_df(any_mode, [row for row, _ in cases], SONGS_SCHEMA)
    assert_same_rows(cleaning.clean_songs(raw_df), [row for _, row in cases if row])


def test_clean_users(any_mode):
    cases = [
        (("ada", 13, " in "), ("IN", "Ada", "", "Teen")),
        (("BO CHEN", 17, None), ("UNKNOWN", "Bo", "Chen", "Teen")),
        (("cy  dale", 18, "  "), ("", "Cy", "", "Adult")),
        ((" di fox", 40, "usa"), ("USA", "", "Di", "Adult")),
        (("eli van gor", 41, "uk"), ("UK", "Eli", "Van", "Middle adulthood")),
        ((None, 60, "uk"), ("UK", None, "", "Middle adulthood")),
        (("mary-jane o'neil", 61, "uk"), ("UK", "Mary-jane", "O'neil", "Senior")),
        *[(("gus hale", 85, "uk"), ("UK", "Gus", "Hale", "Senior"))] * 2,
        *[(("out", age, "uk"), None) for age in (12, 86, None)],
    ]
    raw_df = create_df(
        any_mode, [row for row, _ in cases], "name string, age int, country string"
    )
    assert_same_rows(
        cleaning.clean_users(raw_df),
        [(*row[:2], *expected) for row, expected in cases if expected],
    )


def test_clean_users_accepts_string_and_fractional_ages(any_mode):
    def get_segments(ages, dtype):
        raw_df = create_df(
            any_mode,
            [("a", age, "uk") for age in ages],
            USERS_SCHEMA_TEMPLATE.format(dtype),
        )
        return cleaning.clean_users(raw_df).select("age", "user_segment")

    assert_same_rows(get_segments(["40.5", "n/a", "12"], "string"), [("40.5", "Adult")])
    assert_same_rows(
        get_segments([40.5, 85.5, float("nan")], "double"), [(40.5, "Middle adulthood")]
    )


def test_coerce_int_returns_null_for_out_of_range_values(any_mode):
    raw_df = create_df(
        any_mode,
        [(2**31, 1e30), (-7, -7.9), (None, float("nan"))],
        "a bigint, b double",
    )
    assert_same_rows(
        cleaning.coerce_int(raw_df, ["a", "b"]), [(None, None), (-7, -7), (None, None)]
    )


def test_extra_columns_pass_through_and_break_deduplication_ties(spark):
    rows = [("z", "1", "abe", "uk", [1]), ("y", "1", "ABE", "UK", [2])]
    raw_df = create_df(
        spark, rows, f"`label.name` string, {ARTISTS_SCHEMA}, tags array<int>"
    )
    cleaned_df = cleaning.clean_artists(raw_df.repartition(2))
    assert cleaned_df.columns == raw_df.columns
    assert_same_rows(cleaned_df, [("y", 1, "Abe", "United Kingdom", [2])])


def test_country_aliases_are_configurable(spark):
    raw_df = create_df(spark, [("1", "a", " Brasil"), ("2", "b", "uk")], ARTISTS_SCHEMA)
    mapped_df = cleaning.canonical_country(
        raw_df, {"Brazil": ["brasil", "brazil"]}, "Elsewhere"
    )
    assert_same_rows(mapped_df.select("country"), [("Brazil",), ("Elsewhere",)])
