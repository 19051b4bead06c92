"""Tests for pattern- and context-based PII detection. All addresses and numbers are synthetic."""

from random import Random

from plantfeed.llm.personal_data import BootstrapConfig, find_personal_data, redact
from tests.llm.brute_force import PII_PATTERNS, find_pii_spans
from tests.llm.support import (
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, to_sorted_rows


def _make_documents(spark, texts):
    return table(spark, [(n, text, "a") for n, text in enumerate(texts)])


def _detect_identifiers(spark, texts, **options):
    rows = find_personal_data(_make_documents(spark, texts), **options).collect()
    spans = [(row.doc_id, *span) for row in rows for span in row.spans]
    return {
        texts[n][start:end] for n, start, end, kind in spans if kind == "identifier"
    }


def test_base_spans_match_reference_regexes(spark):
    fragments = [
        "a",
        "_",
        "@",
        ".",
        ".",
        "-",
        " ",
        "+",
        "(",
        "🙂",
        "1",
        "0",
        "25",
        "256",
        "0000",
        "x.y",
    ]
    texts = ["".join(Random(n).choices(fragments, k=150)) for n in range(300)]
    texts += [
        "a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.1.1.1 0000000000001.2.3.4 99999999999.1.1.1",
        "é🙂 4111 1111-1111 1111, 4111111111111112, +4 111 111 111 117 1.2.3.4@example.org",
        "+1 (017) 555-7713\n+12345678",
        " ".join(f"user{n}@example.org" for n in range(3000)),
    ]
    rows = [(n, text, "a") for n, text in enumerate(texts)] + make_edge_case_documents()
    result = find_personal_data(with_conflicting_columns(table(spark, rows))).collect()
    base_spans = [
        (row.doc_id, [tuple(s) for s in row.spans if s.kind in PII_PATTERNS])
        for row in result
    ]
    assert_same_rows(base_spans, [(n, find_pii_spans(text)) for n, text, _ in rows])
    assert {span[2] for _, spans in base_spans for span in spans} == set(PII_PATTERNS)


def test_long_repetitive_texts_cause_no_overflow_or_false_positives(spark):
    repetitive_texts = [
        "7" * 200_000,
        "1 " * 100_000,
        "a-" * 100_000 + "@",
        "+1" * 100_000,
    ]
    texts = [*repetitive_texts, "a@b" + ".c" * 100_000]
    result = find_personal_data(_make_documents(spark, texts)).selectExpr(
        "doc_id", "size(spans)"
    )
    assert to_sorted_rows(result) == [(0, 0), (1, 0), (2, 0), (3, 0), (4, 1)]


def test_bootstrap_iteratively_discovers_identifiers_from_seed_contexts(spark):
    def pad_with_random_words(seed, phrase):
        return f"{generate_text(seed, 5)} {phrase} {generate_text(-seed - 1, 5)}"

    handles = [f"handle_{n}77" for n in range(12)]
    phrases = [f"reach me at user{n}@example.org" for n in range(120)]
    phrases += [f"reach me at {handle}" for handle in handles]
    phrases += [f"my login: {handle}" for handle in [*handles, "ZX-99-0421"]]
    phrases += [f"part number PN{n:05}" for n in range(30)] + [
        "reach me at home",
        "nothing",
    ]
    texts = [pad_with_random_words(n, phrase) for n, phrase in enumerate(phrases)]
    texts += ["part number 10.0.0.1"] * 500

    assert _detect_identifiers(
        spark, texts, bootstrap=BootstrapConfig(max_iterations=1)
    ) == set(handles)
    assert _detect_identifiers(spark, texts) == {*handles, "ZX-99-0421"}


def test_explicit_seeds_start_bootstrap_when_no_pattern_matches(spark):
    badges = [f"B-{n:05}" for n in range(12)]
    seeds = table(spark, zip(badges[:10]), "value string")
    assert _detect_identifiers(
        spark, [f"badge {badge}" for badge in badges], seeds=seeds
    ) == set(badges)


def test_redaction_changes_only_pii_spans(spark):
    redactions = {
        "é🙂 a@example.org,1.2.3.4": "é🙂 [EMAIL],[IP]",
        "1.2.3.4@example.org or +1 (017) 555-7713 now": "[EMAIL] or [PHONE] now",
        "version 4.0": "version 4.0",
    }
    rows = [(1, text, "a") for text in redactions] * 2 + make_edge_case_documents()
    docs = with_conflicting_columns(table(spark, rows)).selectExpr(
        "*", "length(text) AS n"
    )
    redacted = redact(docs, length_column="n")
    assert redacted.dtypes == docs.dtypes
    texts = [(n, redactions.get(text, text)) for n, text, _ in rows]
    expected = [(n, text, None if text is None else len(text)) for n, text in texts]
    assert_same_rows(redacted.select("doc_id", "text", "n"), expected)
