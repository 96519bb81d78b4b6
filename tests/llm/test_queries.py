"""Test the predefined queries and the pipeline on sample, edge-case and empty tables."""

import re
import zlib
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from listenlake.llm import queries
from listenlake.llm.tables import read_documents
from listenlake.sources.workspace import materialize
from tests.comparison import assert_same_rows, create_df
from tests.llm import test_credentials, test_personal_data
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    make_document_rows,
    sample_rows,
)
from tests.llm.test_mixing import reference_targets
from tests.work import PlanLog

TABLES = ("documents", "benchmark", "conversations")
WITH_SQL = ("formatted_chats", "benchmark_contamination", "deduplicated_lines")
JVM_ONLY_QUERIES = (
    "formatted_chats",
    "personal_data",
    "source_mix",
    "deduplicated_lines",
    "leaked_credentials",
    "document_quality",
)

# Synthetic chat turns.
EDGE_CASE_TURNS = [
    *[(1, 0, "user", "hi"), (1, 1, "assistant", "é")] * 2,
    *[(2, 0, "user", "hi"), (3, 7, "user", "hi"), (3, 2000, "assistant", "é")],
    *[(4, None, None, None), (4, 0, "assistant", "a"), (4, 0, "assistant", "b")],
    *[(4, 5000, "assistant", "c"), (None, 0, "user", "lost")],
]


@pytest.fixture(autouse=True)
def no_step_pairs_all_rows(spark):
    plan_log = PlanLog(spark)
    yield
    assert not [
        plan for plan in plan_log.new_plans() if re.search("Cartesian|NestedLoop", plan)
    ]


def write_tables(spark, data_dir, doc_rows, items=(), turns=()) -> str:
    tables = (
        documents(spark, doc_rows).withColumn("n_chars", F.length("text").cast("long")),
        create_df(spark, items, "item_id long, text string"),
        create_df(spark, turns, "conv_id long, turn long, role string, text string"),
    )
    for name, table in zip(TABLES, tables):
        duckdb.from_arrow(table.toArrow()).write_parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def hash_findings(findings: list[tuple]) -> str:
    return sha256(
        ",".join(f"{kind}:{start}:{end}" for kind, start, end in findings).encode()
    ).hexdigest()


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus_dir(request, spark, sample_dir, tmp_path):
    if request.param == "sample":
        return sample_dir
    if request.param == "empty":
        return write_tables(spark, tmp_path, [])
    rows = [row for row in edge_case_rows() if row[0] != 9004] + make_document_rows(
        [generate_text("anonymous", 48)]
    )
    items = [
        (10, generate_text("one", 20)),
        (9, generate_text("one", 15)),
        (None, "least"),
        (3, None),
    ]
    return write_tables(spark, tmp_path, rows, items, EDGE_CASE_TURNS)


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, corpus_dir, name):
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'"
        )
    expected = connection.sql(getattr(queries, f"{name.upper()}_SQL"))
    result_df = getattr(queries, name)(spark, corpus_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


@pytest.mark.parametrize("name", JVM_ONLY_QUERIES)
def test_query_uses_no_python_udfs(spark, tmp_path, name):
    data_dir = write_tables(
        spark,
        tmp_path,
        make_document_rows([generate_text(0, 60)] * 2),
        turns=EDGE_CASE_TURNS,
    )
    plan_log = PlanLog(spark)
    assert getattr(queries, name)(spark, data_dir).collect()
    assert not [
        plan
        for plan in plan_log.new_plans()
        if re.search("EvalPython|InArrow|InPandas", plan)
    ]


def test_personal_data_is_ordered_by_kind_and_credentials_by_offset(spark, tmp_path):
    # Synthetic personal data and credentials.
    text = f"+1 202 555 0100, 10.0.0.1 {'ab12' * 4} a@example.org token={'0f' * 8} b@example.org"
    data_dir = write_tables(spark, tmp_path, make_document_rows([text, None]))
    pii_findings = test_personal_data.plain_findings(text)
    credential_findings = sorted(
        test_credentials.reference_findings(text), key=lambda finding: finding[1]
    )
    for query, expected, counts in [
        (queries.personal_data, pii_findings, (2, 1, 0, 1)),
        (queries.leaked_credentials, credential_findings, (1, 0, 2)),
    ]:
        text_row, null_text_row = sorted(query(spark, data_dir).collect())
        assert text_row[1:-1] == (*counts, hash_findings(expected))
        assert sha256(text_row.spans.encode()).hexdigest() == text_row.base_sha256
        assert null_text_row[1:] == (*[0] * len(counts), hash_findings([]), "")


def test_findings_in_a_large_dump_are_not_truncated(spark, tmp_path):
    # Synthetic credential dump.
    dump = " ".join(f"{n:016x}" for n in range(100_000))
    data_dir = write_tables(spark, tmp_path, make_document_rows([dump]))
    (row,) = queries.leaked_credentials(spark, data_dir).collect()
    assert row.n_hex == len(row.spans.split(",")) == 100_000


def test_invalid_utf8_is_read_as_the_replacement_character(spark, tmp_path):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    for name, content in [
        ("broken", b"caf\xe9 au lait"),
        ("mended", "caf\ufffd au lait".encode()),
    ]:
        text = F.lit(content).cast("string")
        docs = documents(spark, make_document_rows([""])).withColumn("text", text)
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        docs.select(F.lit(1).alias("item_id"), "text").write.parquet(
            f"{tmp_path}/{name}/benchmark.parquet"
        )
    python_udf_queries = (
        "benchmark_contamination near_duplicates document_likelihood document_languages"
    )
    for query in (getattr(queries, name) for name in python_udf_queries.split()):
        assert_same_rows(
            query(spark, f"{tmp_path}/broken"), query(spark, f"{tmp_path}/mended")
        )


def test_folds_are_assigned_by_crc32_of_doc_id(spark, tmp_path):
    data_dir = write_tables(
        spark,
        tmp_path,
        [*make_document_rows(["a text"] * 40), (None, "text", "en", "web")],
    )
    splits = [(queries.document_likelihood, 7, 2), (queries.document_languages, 3, 1)]
    for query, num_folds, held_out_fold in splits:
        expected = [
            (n, zlib.crc32(str(n).encode()) % num_folds == held_out_fold)
            for n in range(40)
        ]
        result_df = query(spark, data_dir).select("doc_id", "held_out")
        assert_same_rows(result_df, [*expected, (None, False)])


def test_fingerprints_are_sixteen_hexadecimal_digits(spark, corpus_dir):
    results = queries.near_duplicates(spark, corpus_dir).collect()
    assert len(results) == len(sample_rows(corpus_dir))
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in results)


def test_default_mix_meets_its_targets(spark, sample_dir):
    usage_df = queries.source_mix(spark, sample_dir)
    source_totals = usage_df.groupBy("source", "target").sum("taken").collect()
    assert_same_rows(
        [row[:2] for row in source_totals],
        reference_targets(sample_rows(sample_dir)).items(),
    )
    assert all(
        abs(sampled_count - target) <= 0.5 for _, target, sampled_count in source_totals
    )


def test_each_stage_drops_the_expected_document(spark, tmp_path):
    item = generate_text("item", 40)
    footer = generate_text("footer", 36)
    long_line = generate_text(0, 3000, per_line=3000)
    texts = [
        long_line,
        f"{generate_text(1, 60)}\n{footer}",
        f"{generate_text(2, 60)}\n{footer}",
        "too short",
    ]
    texts += [texts[1], f"{long_line} more", f"{generate_text(6, 100)} {item}"]
    data_dir = write_tables(spark, tmp_path, make_document_rows(texts), [(1, item)])
    docs = original_df = read_documents(spark, data_dir)
    remaining_ids = set(range(len(texts)))
    for (name, stage), dropped_id in zip(corpus_pipeline.STAGES, [3, 4, 5, 6]):
        docs = materialize(stage(spark, docs, data_dir), name)
        remaining_ids.remove(dropped_id)
        assert docs.dtypes == original_df.dtypes
        assert {row.doc_id for row in docs.collect()} == remaining_ids
    trimmed_row = docs.where("doc_id = 2").first()
    assert (trimmed_row.text, trimmed_row.n_chars) == (
        generate_text(2, 60),
        len(generate_text(2, 60)),
    )
    chunks = corpus_pipeline.run(spark, data_dir).collect()
    assert {chunk.doc_id for chunk in chunks} == remaining_ids
    assert sum(len(chunk.text.split()) for chunk in chunks) == 1.5 * (3000 + 96 + 60)


@pytest.mark.parametrize("number, kept", [(0, 8), (1, 16), (2, 11), (3, 15)])
def test_each_filtering_stage_handles_edge_case_rows(spark, tmp_path, number, kept):
    data_dir = write_tables(spark, tmp_path, edge_case_rows(), [(1, "least")])
    docs = read_documents(spark, data_dir)
    results = corpus_pipeline.STAGES[number][1](spark, docs, data_dir).collect()
    assert len(results) == kept and set(results) <= set(docs.collect())


def test_pipeline_returns_no_rows_for_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []


def test_cli_writes_the_mix_in_training_order(spark, sample_dir, tmp_path):
    corpus_pipeline.main(["--data", sample_dir, "--out", f"{tmp_path}/mix"])
    files = [duckdb.read_parquet(str(path)) for path in tmp_path.glob("mix/*.parquet")]
    sort_keys_per_file = [
        file.select("shard, slot, position").fetchall() for file in files
    ]
    assert any(sort_keys_per_file) and all(
        keys == sorted(set(keys)) for keys in sort_keys_per_file
    )
