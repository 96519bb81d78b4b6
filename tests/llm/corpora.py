"""Small test corpora. All texts, addresses, numbers and credentials are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparison import create_df

SCHEMA = "doc_id long, text string, lang string, source string"

# Names that the operators use internally for columns and lambda arguments.
CONFLICTING_COLUMNS = (
    "key row _key size words lines start end kind kept score stream offset group removed "
    "remaining place fingerprint held_out weight block part digest position x_1 a.b"
).split()


def generate_text(seed: object, num_words: int, per_line: int = 12) -> str:
    """Generate random pronounceable words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    syllables = [a + b for a in "bdklmnprst" for b in "aeiou"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + per_line]) for i in range(0, num_words, per_line)
    )


def make_document_rows(texts, lang: str = "en", source: str = "web") -> list[tuple]:
    """Build one document row per text, with sequential ids starting at 0."""
    return [(doc_id, text, lang, source) for doc_id, text in enumerate(texts)]


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and long texts, and duplicate rows and ids."""
    return [
        (9001, None, "en", "web"),
        (9002, "", None, None),
        (9003, " \t\n\v\f\r\n", "en", None),
        (9004, generate_text("long", 40_000), None, "web"),
        (9005, "x" * 100_000 + " " + "7" * 100_000, "en", "web"),
        (9006, "Ünï ÉCOLE \U0001f600 no break İ 漢字 \x00 end\x1f\x85", "fr", ""),
        *[(9007, generate_text("repeated", 80), "en", "web")] * 3,
        (9008, generate_text("one", 70), "en", "web"),
        (9008, generate_text("other", 70), "de", "books"),
        (None, generate_text("anonymous", 60), "en", "web"),
        (None, generate_text("nameless", 60), "en", "web"),
        (None, None, None, None),
        (-(2**63), "least", "en", "web"),
        (2**63 - 1, "two Words", "en", "web"),
    ]


def sample_rows(sample_dir: str, table: str = "documents") -> list[tuple]:
    """Read a sample table as tuples, excluding the ``n_chars`` column."""
    records = pq.read_table(Path(sample_dir, f"{table}.parquet")).to_pylist()
    return [
        tuple(value for name, value in row.items() if name != "n_chars")
        for row in records
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that conflict with the operators' internal names."""
    return df.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame that includes the conflicting columns."""
    return with_conflicting_columns(create_df(spark, rows, SCHEMA)).repartition(3)


def findings_to_tuples(findings: list) -> tuple:
    """Convert an array of findings to sorted tuples."""
    return tuple(sorted(map(tuple, findings)))
