"""Test deduplication of repeated line windows against a sequential, single-pass reference."""

import random

import pytest

from listenlake.llm.repeated_lines import dedup_lines, drop_repeated_lines
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, make_document_rows


def brute_force(texts: list[str], window_size: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        lines, removed_indices = text.split("\n"), set()
        non_blank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for start in range(len(non_blank_indices) - window_size + 1):
            window_indices = non_blank_indices[start : start + window_size]
            window = tuple(lines[index].strip() for index in window_indices)
            if window in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results.append(
            (
                doc_id,
                deduped_text,
                len(lines),
                len(removed_indices),
                sorted(removed_indices),
            )
        )
    return results


@pytest.mark.parametrize("size", [1, 3])
def test_removes_later_occurrences(any_mode, size):
    rng = random.Random(0)
    lines = [*"abcdefghijkl", " a\r", "é", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(200)]
    texts.append("\n".join(rng.choices([*lines, *"mnopqrstuvwxyz"], k=30_000)))
    results = dedup_lines(
        documents(any_mode, make_document_rows(texts)[::-1]), size
    ).collect()
    expanded_rows = [
        (*row[:4], [index for span in row.removed for index in range(*span)])
        for row in results
    ]
    assert_same_rows(expanded_rows, brute_force(texts, size))


def test_edge_case_rows_without_repeats_are_unchanged(spark):
    docs = documents(spark, edge_case_rows())
    assert_same_rows(drop_repeated_lines(docs), docs)
    null_text_df = dedup_lines(docs).filter("text IS NULL").drop("doc_id")
    assert_same_rows(null_text_df, [(None, 0, 0, [])] * 2)


def test_drops_emptied_documents_and_orders_null_ids_last(spark):
    rows = [
        (None, "a\nb\nc\nown", "en", "web"),
        *make_document_rows(["a\nb\nc", "a\n\nb\nc\n", "a\nb"]),
    ]
    deduped_df = drop_repeated_lines(documents(spark, rows)).select("doc_id", "text")
    assert_same_rows(deduped_df, [(0, "a\nb\nc"), (2, "a\nb"), (None, "own")])


def test_deduplicates_passage_shared_by_texts_with_the_same_id(spark):
    rows = [(1, f"a\nb\nc\n{suffix}", "en", "web") for suffix in "xy"]
    assert_same_rows(
        dedup_lines(documents(spark, rows)).select("n_removed"), [(0,), (3,)]
    )


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
