"""Test that applying decisions to documents is exact at any bitmap size and shuffles few rows."""

import pytest
from pyspark.sql import functions as F

from listenlake.llm.documents import document_key, split_by_decision, drop_rejected
from listenlake.llm.repeated_lines import drop_repeated_lines
from listenlake.llm.simhash import drop_near_duplicates
from listenlake.session import overridden
from listenlake.sources.workspace import materialize
from tests.comparison import assert_same_rows, final_plan
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    make_document_rows,
)
from tests.test_skew import LARGE_SCALE_CONF
from tests.work import count_shuffled_rows

MAX_BITMAP_BITS_TARGET = "listenlake.llm.documents.MAX_BITMAP_BITS"


def numbered_documents(spark, count: int):
    return spark.range(count).selectExpr("id AS doc_id", "string(id) AS text")


def test_bitmap_has_no_false_negatives_and_few_false_positives(any_mode):
    docs = numbered_documents(any_mode, 50_000)
    has_decision = F.col("doc_id") % 10 == 0
    candidates_df, unmatched_df = split_by_decision(
        docs, docs.filter(has_decision).select(document_key())
    )
    assert unmatched_df.filter(has_decision).isEmpty()
    assert 5_000 <= candidates_df.count() == 50_000 - unmatched_df.count() < 6_000


def test_rows_without_a_decision_bypass_the_shuffle(spark):
    docs = numbered_documents(spark, 50_000)
    rejected_df = docs.filter("doc_id % 500 = 0").select(document_key())
    assert (
        count_shuffled_rows(
            spark, lambda: materialize(drop_rejected(docs, rejected_df), "kept")
        )
        < 2_000
    )


def test_skewed_rejected_key_is_split_across_tasks(spark):
    docs = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "'a' AS text"
    )
    with overridden(spark, LARGE_SCALE_CONF):
        filtered_df = drop_rejected(
            docs, docs.filter("doc_id = 0").select(document_key())
        )
        assert len(filtered_df.collect()) == 40_000
        assert "skew=true" in final_plan(filtered_df)


@pytest.mark.parametrize("bits", [1, 5, 2**30])
def test_drops_only_rejected_texts_for_duplicate_or_null_ids(spark, monkeypatch, bits):
    monkeypatch.setattr(MAX_BITMAP_BITS_TARGET, bits)
    docs = documents(spark, edge_case_rows())
    texts = [
        generate_text("one", 70),
        generate_text("anonymous", 60),
        generate_text("repeated", 80),
    ]
    is_rejected = F.col("text").isin(texts).eqNullSafe(True)
    filtered_df = drop_rejected(docs, docs.filter(is_rejected).select(document_key()))
    assert_same_rows(filtered_df, docs.filter(~is_rejected))


@pytest.mark.parametrize("operator", [drop_repeated_lines, drop_near_duplicates])
def test_saturated_bitmap_does_not_change_results(spark, monkeypatch, operator):
    docs = documents(
        spark,
        edge_case_rows()
        + make_document_rows([generate_text(n % 20, 60) for n in range(30)]),
    )
    baseline_rows = operator(docs).collect()
    monkeypatch.setattr(MAX_BITMAP_BITS_TARGET, 1)
    assert len(baseline_rows) < docs.count()
    assert_same_rows(operator(docs), baseline_rows)
