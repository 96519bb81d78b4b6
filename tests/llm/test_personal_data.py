"""Test PII detection by strict format and bootstrapped context. All addresses and numbers are synthetic."""

import random
import re

from listenlake.llm.personal_data import BootstrapConfig, find_personal_data
from tests.comparison import assert_same_rows, create_df
from tests.llm.corpora import (
    documents,
    findings_to_tuples,
    edge_case_rows,
    make_document_rows,
    sample_rows,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    reversed_digits = extract_digits(value)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * d, 10)) for d in reversed_digits[1::2])
    ) % 10 == 0


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 16 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}
REQUIRED_CHARACTER = {"email": "@", "ip": "."}


def plain_findings(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        if REQUIRED_CHARACTER.get(kind, "") in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def discovered(spark, texts, **options) -> set[tuple[str, str]]:
    results = find_personal_data(
        documents(spark, make_document_rows(texts)), **options
    ).collect()
    return {
        (kind, texts[row.doc_id][start:end])
        for row in results
        for kind, start, end in row.discovered
    }


def test_format_findings_match_reference_patterns(any_mode, sample_dir):
    rng = random.Random(0)
    fragments = [
        *"@.+- _(é\U0001f600\n",
        "a",
        "b.c",
        "x@y.z",
        "1",
        "255.",
        "256",
        "0001.2.3.4",
    ]
    fragments += ["+1 555 0100", "4111 1111 1111 1111", "4111-1111-1111-1112"]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)
    ]
    rows = (
        make_document_rows(["a@b.c_d@e.f", *fuzz_texts])
        + edge_case_rows()
        + sample_rows(sample_dir)
    )
    results = find_personal_data(documents(any_mode, rows)).collect()
    expected = [(row[0], findings_to_tuples(plain_findings(row[1]))) for row in rows]
    assert {kind for _, findings in expected for kind, *_ in findings} == set(
        REFERENCE_FORMATS
    )
    assert_same_rows(
        [(row.doc_id, findings_to_tuples(row.base)) for row in results], expected
    )


def test_discovers_unknown_formats_from_reliable_contexts(spark):
    texts = [f"Please call +1 202 555 01{n:02} today" for n in range(12)]
    texts += [f"Write to user{n}@example.org soon" for n in range(12)]
    texts += [
        "Just call (020) 7946 0000.",
        "or to ann [at] example [dot] org",
        "(020) 7946 0000",
    ]
    texts += ["Order 7946 1111 has shipped", "We call version2beta stable"]
    assert discovered(spark, texts) == {
        ("phone", "(020) 7946 0000"),
        ("email", "ann [at] example [dot] org"),
    }


def test_discovered_values_seed_later_iterations(spark):
    local_numbers = [f"555-01{n:02}" for n in range(8)]
    texts = [f"call +1 202 555 01{n:02}" for n in range(40)]
    texts += [
        f"{verb} {number}" for number in local_numbers for verb in ("call", "fax")
    ] + ["fax 555-0199"]
    first_iteration_findings = {("phone", number) for number in local_numbers}
    assert (
        discovered(spark, texts, settings=BootstrapConfig(iterations=1))
        == first_iteration_findings
    )
    assert discovered(spark, texts) == first_iteration_findings | {
        ("phone", "555-0199")
    }


def test_duplicate_values_and_ambiguous_contexts_yield_no_discoveries(spark):
    texts = ["call +1 202 555 0100"] * 50 + ["call 555-0111", "see 555-0122"]
    texts += [f"see +1 202 555 01{n:02}" for n in range(9)] + [
        f"see 10.0.0.{n}" for n in range(9)
    ]
    assert discovered(spark, texts) == set()


def test_seeds_can_define_a_custom_kind(spark):
    badges = [f"EMP-{n:04}" for n in range(7)]
    seeds = [("badge", badge) for badge in badges[:6]] + [
        ("badge", None),
        (None, "EMP-0006"),
    ]
    texts = [f"wearing badge {badge}" for badge in badges]
    findings = discovered(
        spark, texts, seeds=create_df(spark, seeds, "kind string, value string")
    )
    assert findings == {("badge", badge) for badge in badges}


def test_empty_input(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
