"""Predefined corpus queries, each applying one operator to a full table in a data directory.

Each ``<NAME>_SQL`` constant is the equivalent DuckDB query, used as a reference in the tests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.llm.chat import format_conversations
from listenlake.llm.credentials import STRONG_KINDS, find_credentials
from listenlake.llm.decontamination import find_contamination
from listenlake.llm.language import identify_languages, learn_profiles
from listenlake.llm.likelihood import score_documents
from listenlake.llm.mixing import MixPlan, MixConfig, assign_cyclic_weights, mix_sources
from listenlake.llm.personal_data import PII_KINDS, find_personal_data
from listenlake.llm.quality import assess_quality
from listenlake.llm.repeated_lines import dedup_lines
from listenlake.llm.simhash import find_near_duplicate_groups
from listenlake.llm.spans import format_findings, filter_by_kind
from listenlake.llm.tables import read_benchmark, read_conversations, read_documents

SOURCE_WEIGHTS = (3, 1, 2)
RECIPE = MixConfig(ratio=1.5, max_epochs=2)


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations for training, dropping any that are a prefix of another."""
    chats = format_conversations(read_conversations(spark, data_dir))
    return chats.withColumn("loss_spans", _format_ranges("loss_spans"))


FORMATTED_CHATS_SQL = """
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL
), placed AS (
    SELECT *, md5(concat_ws(':', length(role), role, text)) AS digest,
           '<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10) AS rendered,
           row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, digest) AS place,
           (place - 1) // 1024 AS part
    FROM turns
), different AS (
    SELECT content, min(conv_id) AS conv_id, count(*) AS n_copies
    FROM (SELECT conv_id, string_agg(digest ORDER BY place) AS content FROM placed GROUP BY conv_id)
    GROUP BY content
), maximal AS (
    SELECT * FROM different own
    WHERE NOT EXISTS (FROM different other WHERE starts_with(other.content, own.content || ','))
), measured AS (
    SELECT *, sum(length(rendered)) OVER (PARTITION BY conv_id, part ORDER BY place) AS reach
    FROM placed JOIN maximal USING (conv_id)
)
SELECT conv_id, part, count(*) AS n_turns, n_copies,
       string_agg(rendered, '' ORDER BY place) AS text,
       coalesce(string_agg((reach - 11 - length(text)) || ':' || reach, ',' ORDER BY place)
                FILTER (role = 'assistant'), '') AS loss_spans
FROM measured GROUP BY conv_id, part, n_copies
"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: email and IP addresses, card and phone numbers."""
    findings = find_personal_data(read_documents(spark, data_dir))
    return _build_span_report(
        findings, "discovered", PII_KINDS, order=["rank", "start"]
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix uses from each document."""
    return build_standard_mix(read_documents(spark, data_dir)).usage()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with a count and digest of the matched items."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, row_number() OVER () AS row, text FROM documents
    UNION ALL SELECT true, item_id, 0, text FROM benchmark
), split AS MATERIALIZED (
    SELECT is_item, id, row, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, size, unnest(list_transform(
        range(len(words) - size + 1), lambda i: array_to_string(words[i + 1:i + size], ' '))) AS run
    FROM (SELECT *, least(len(words), 13) AS size FROM split WHERE is_item AND len(words) > 0)
), runs AS (
    SELECT row, size, unnest(range(len(words) - size + 1)) AS start, unnest(list_transform(
        range(len(words) - size + 1), lambda i: array_to_string(words[i + 1:i + size], ' '))) AS run
    FROM split, (SELECT DISTINCT size FROM windows) WHERE NOT is_item
), hits AS (
    SELECT row, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
    FROM runs JOIN windows USING (size, run)
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (row) WHERE NOT is_item GROUP BY row, id, len(words)
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under models trained on six of seven folds."""
    return score_documents(read_documents(spark, data_dir), held_out=_in_fold(2, of=7))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the three-line windows that occur earlier in the corpus."""
    return dedup_lines(read_documents(spark, data_dir)).withColumn(
        "removed", _format_ranges("removed")
    )


DEDUPLICATED_LINES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY doc_id NULLS LAST) AS doc, split(text, chr(10)) AS lines
    FROM (SELECT DISTINCT doc_id, text FROM documents)
), lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM (SELECT doc, unnest(lines) AS line, unnest(range(len(lines))) AS number FROM texts)
), windows AS (
    SELECT doc, number AS first, lead(number, 2) OVER own AS last,
           [content, lead(content, 1) OVER own, lead(content, 2) OVER own] AS contents
    FROM lines WHERE content <> '' WINDOW own AS (PARTITION BY doc ORDER BY number)
), later AS (
    SELECT * FROM windows WHERE last IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc, first) > 1
), covered AS (
    SELECT DISTINCT doc, unnest(range(first, last + 1)) AS number FROM later
), ranges AS (
    SELECT doc, min(number) AS start, max(number) + 1 AS stop
    FROM (SELECT *, number - row_number() OVER (PARTITION BY doc ORDER BY number) AS run
          FROM covered)
    GROUP BY doc, run
), cuts AS (
    SELECT doc, sum(stop - start) AS n, string_agg(start || ':' || stop, ',' ORDER BY start) AS list
    FROM ranges GROUP BY doc
), remains AS (
    SELECT doc, string_agg(line, chr(10) ORDER BY number) AS remaining
    FROM lines ANTI JOIN covered USING (doc, number) GROUP BY doc
)
SELECT d.doc_id, if(d.text IS NULL, NULL, coalesce(remaining, '')) AS text,
       coalesce(len(t.lines), 0) AS n_lines, coalesce(n, 0)::BIGINT AS n_removed,
       coalesce(list, '') AS removed
FROM (SELECT doc_id, text FROM documents) d
JOIN texts t ON d.doc_id IS NOT DISTINCT FROM t.doc_id AND d.text IS NOT DISTINCT FROM t.text
LEFT JOIN cuts USING (doc) LEFT JOIN remains USING (doc)
"""


def leaked_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's passwords, keys and tokens, with their accounts and servers."""
    findings = find_credentials(read_documents(spark, data_dir))
    return _build_span_report(findings, "linked", STRONG_KINDS, order=["start", "rank"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is typical of its language and source."""
    return assess_quality(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using profiles trained on two of three folds."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    profiles = learn_profiles(docs.filter(~held_out))
    return identify_languages(docs, profiles, held_out.alias("held_out"))


def build_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix 1.5 times the corpus size, with source weights cycling through 3, 1 and 2."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), RECIPE)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``of`` is ``fold``. Null IDs match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _format_ranges(column: str) -> Column:
    """Format ranges as comma-separated ``start:end`` pairs."""
    return F.array_join(
        F.transform(column, lambda r: F.concat_ws(":", r["start"], r["end"])), ","
    )


def _build_span_report(
    findings: DataFrame, extra_column: str, kinds: tuple, order: list[str]
) -> DataFrame:
    return findings.select(
        "doc_id",
        *[
            F.size(filter_by_kind("base", kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_findings("base", kinds, order), 256).alias("base_sha256"),
        format_findings(F.concat("base", extra_column), kinds, order).alias("spans"),
    )
