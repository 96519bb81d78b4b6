"""Test the containment join against a brute-force sliding-window search."""

import random
import re
from collections import defaultdict

import pytest

from listenlake.llm.decontamination import (
    MAX_FILTER_CELLS,
    drop_contaminated,
    find_contamination,
)
from tests.comparison import assert_same_rows, create_df
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    make_document_rows,
    with_conflicting_columns,
)


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_df(spark, items, "item_id long, text string")
    )


def tokenize_words(text: str | None) -> tuple:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram[words[start : start + 13]].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    results = []
    for doc_id, text, *_ in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids - {None}
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(hit_positions),
                sorted(matched_ids),
                contaminated,
            )
        )
    return results


def assert_matches_brute_force(spark, rows, items, **options):
    results = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items), **options
    ).collect()
    expanded_rows = [
        (*row[:3], [n for hit in row.hits for n in range(*hit)], *row[4:])
        for row in results
    ]
    assert_same_rows(expanded_rows, brute_force(rows, items))


@pytest.mark.parametrize("cells", [1, 50, MAX_FILTER_CELLS])
def test_matches_brute_force_when_most_shingles_match_by_chance(spark, cells):
    rng = random.Random(0)

    def random_text(length: int) -> str:
        return " ".join(rng.choices(["a", "B,", "é"], [5, 5, 1], k=length))

    items = [(n, random_text(rng.randint(7, 30))) for n in range(40)] + [
        (40, "é é"),
        (41, "rare"),
    ]
    texts = [random_text(rng.randrange(700)) for _ in range(40)] + [
        "so RARE!",
        "é",
        "É é",
    ]
    assert_matches_brute_force(
        spark, make_document_rows(texts), items, max_filter_cells=cells
    )


def test_matches_brute_force_on_edge_case_documents_and_items(any_mode):
    long_passage = " ".join(generate_text("long", 40_000).split()[1000:2500])
    items = [
        (1, long_passage),
        (2, None),
        (3, "?!"),
        (None, "least"),
        (4, "TWO-words"),
        (10, "ÉCOLE"),
    ]
    items += [(5, generate_text("repeated", 80))] * 2 + [
        (5, generate_text("one", 70)),
        (6, generate_text("nameless", 20)),
    ]
    assert_matches_brute_force(any_mode, edge_case_rows(), items)


def test_contamination_threshold_is_five_percent_of_words(spark):
    passage = generate_text("item", 13)
    twelve_words = passage.rsplit(maxsplit=1)[0]
    texts = [
        f"{generate_text(1, 247)} {passage}",
        f"{generate_text(2, 248)} {passage}",
        twelve_words,
        None,
    ]
    docs = documents(spark, make_document_rows(texts))
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, [(1, passage)]))
    assert_same_rows(clean_df, docs.filter("doc_id > 0"))


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, "an item")])
    assert_matches_brute_force(spark, make_document_rows(["a text"]), [])
