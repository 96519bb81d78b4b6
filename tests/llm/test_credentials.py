"""Test strong credential findings and weak finding linking. All credentials and hosts are fake."""

import random
import re

from listenlake.llm.credentials import (
    COMPLEMENTARY_ROLES,
    ROLE_BY_KIND,
    STRONG_KINDS,
    find_credentials,
    link_weak_findings,
)
from tests.comparison import assert_same_rows, create_df
from tests.llm.corpora import (
    documents,
    findings_to_tuples,
    edge_case_rows,
    make_document_rows,
    sample_rows,
)

FAKE_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
FAKE_SECRET = "madeUpForTests0" * 2
COMMENTS = "# a remark between two settings\n" * 500

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}

LINKS = {
    "password=short": [],
    f"user=ann at https://example.org {'ab12' * 8}\n\n": [
        "user=ann",
        "https://example.org",
    ],
    f"see https://example.org and {'ab12' * 8}": [],
    f"only {FAKE_SECRET} here": [],
    "user=ann host=db.example.org": [],
    "user=ann\npassword=short": ["user=ann", "password=short"],
    f"\U0001f600 {FAKE_ACCESS_KEY} {FAKE_SECRET} https://example.org": [
        FAKE_SECRET,
        "https://example.org",
    ],
    "token=abcdefghijklmnop for https://example.org": ["https://example.org"],
    "db://ann:short@example.org/x": ["db://ann:short@example.org/x", "ann", "short"],
    "user=ann\npassword=${PASSWORD}": [],
    "user=ann\n \r\npassword=short": [],
    "[first]\nuser=ann\n[second]\npassword=short": [],
    f"user=ann{' ' * 200}pwd=short": ["user=ann", "pwd=short"],
    f"user=ann{' ' * 201}pwd=short": ["user=ann", "pwd=short"],
    f"[first]\nuser=ann\n{COMMENTS}pwd=short": ["user=ann", "pwd=short"],
    f"[first]\nuser=ann\n{COMMENTS}[second]\npwd=short": [],
}


def reference_findings(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]


def test_strong_findings_match_reference_patterns(any_mode, sample_dir):
    rng = random.Random(0)
    tokens = [
        *"\"' :=é\n",
        "ToKen",
        "secret=",
        "api_key: ",
        "APIKEY",
        "paſſwd=",
        "AKIA",
        "AB12CD3",
    ]
    tokens += ["0123abcd", "\U0001f600"]
    random_texts = [
        "".join(rng.choices(tokens, k=rng.randint(1, 25))) for _ in range(2500)
    ]
    rows = (
        make_document_rows([FAKE_ACCESS_KEY, *random_texts])
        + edge_case_rows()
        + sample_rows(sample_dir)
    )
    actual = find_credentials(documents(any_mode, rows)).collect()
    expected = [
        (row[0], findings_to_tuples(reference_findings(row[1]))) for row in rows
    ]
    assert_same_rows(
        [(row.doc_id, findings_to_tuples(row.base)) for row in actual], expected
    )


def test_weak_findings_require_complementary_role_in_scope(spark):
    texts = list(LINKS)
    actual = find_credentials(documents(spark, make_document_rows(texts) * 2)).collect()
    assert len(actual) == 2 * len(texts)
    for row in actual:
        text = texts[row.doc_id]
        assert sorted(text[start:end] for _, start, end in row.linked) == sorted(
            LINKS[text]
        )


def test_reach_limits_link_distance(spark):
    # The username and password are fake.
    rows = make_document_rows([f"user=ann{' ' * gap}pwd=short" for gap in (200, 201)])
    actual = find_credentials(documents(spark, rows), reach=200).collect()
    assert {row.doc_id: len(row.linked) for row in actual} == {0: 2, 1: 0}


def test_does_not_link_across_documents_with_same_id(spark):
    rows = [
        (doc_id, text, "en", "web")
        for doc_id in (1, None)
        for text in ("user=a", "pwd=b")
    ]
    assert [
        row.linked for row in find_credentials(documents(spark, rows)).collect()
    ] == [[]] * 4


def test_interval_join_matches_brute_force(spark):
    rng, max_gap = random.Random(0), 10
    starts = [
        (rng.randrange(25), rng.randrange(2), rng.randrange(400)) for _ in range(900)
    ]
    findings = {
        (
            key,
            scope,
            rng.choice(list(ROLE_BY_KIND)),
            start,
            start + rng.choice([1, 3, 9, 40]),
        )
        for key, scope, start in starts
    }

    def get_nearby_roles(key, scope, _, start, end) -> set[str]:
        in_scope = [finding[2:] for finding in findings if finding[:2] == (key, scope)]
        return {
            ROLE_BY_KIND[kind]
            for kind, a, b in in_scope
            if max(a - end, start - b) <= max_gap
        }

    expected = [
        (finding[0], *finding[2:])
        for finding in findings
        if finding[2] not in STRONG_KINDS
        and any(
            get_nearby_roles(*finding) >= set(required)
            for required in COMPLEMENTARY_ROLES[ROLE_BY_KIND[finding[2]]]
        )
    ]
    df = create_df(
        spark, list(findings), "key int, scope int, kind string, start int, end int"
    )
    assert_same_rows(link_weak_findings(df, max_gap).drop("neighbours"), expected)


def test_links_all_findings_in_dense_document(spark):
    (row,) = find_credentials(
        documents(spark, make_document_rows(["user=a pwd=b " * 5000]))
    ).collect()
    assert len(row.linked) == 10_000


def test_empty_input_returns_no_rows(spark):
    assert find_credentials(documents(spark, [])).collect() == []
