"""Test parsing of delivered CSV lines, using synthetic text with deliberate edge cases."""

import random

from pyspark.sql import functions as F

from listenlake.functions.csv_fields import split_fields
from listenlake.operators.deliveries import parse_lines
from listenlake.plans.inputs import Inputs
from listenlake.session import overridden
from tests.comparison import assert_same_rows, final_plan, create_df

NO_TRIM_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def test_split_fields_round_trips_with_to_csv(any_mode):
    rng = random.Random(6)

    def generate_field() -> str | None:
        return (
            "".join(rng.choices('ab ,"\\\té🎵', k=rng.choice([0, 1, 2, 5, 20_000])))
            or None
        )

    rows = [(generate_field(), generate_field(), generate_field()) for _ in range(200)]
    lines_df = create_df(any_mode, rows, "a string, b string, c string").select(
        F.to_csv(F.struct("*"), NO_TRIM_OPTIONS).alias("line")
    )
    assert_same_rows(lines_df.select(split_fields("line")), [(row,) for row in rows])


def test_parse_lines_joins_small_headers_without_shuffle(spark, sample_dir):
    lines_df = Inputs(spark, sample_dir).table("csv_lines")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert "Exchange hashpartitioning" not in final_plan(parse_lines(lines_df))
