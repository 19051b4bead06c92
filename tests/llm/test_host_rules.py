"""Tests for text statistics and host-level filtering."""

from random import Random

import numpy as np
import pytest

from plantfeed.llm.host_rules import (
    apply_rules,
    extract_domain,
    drop_rejected,
    fit_beta_prior,
)
from tests.llm.brute_force import compute_rule_counts
from tests.llm.support import (
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def test_text_statistics_match_brute_force(spark):
    fragments = ["a", "b", "é", "#<", " ", " ", "\n", "\r\n", "\x0b", "\x1c", "\x85"]
    texts = ["".join(Random(n).choices(fragments, k=n * 4)) for n in range(80)]
    half_repeated_texts = [
        f"{generate_text(1, 15)} {generate_text(1, 15)} {generate_text(2, num_words)}"
        for num_words in (29, 30)
    ]
    rows = [
        (n, text, "a")
        for n, text in enumerate(
            [*texts, *half_repeated_texts, generate_text(3, 49), generate_text(3, 50)]
        )
    ]
    rows += make_edge_case_documents()
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    result = apply_rules(with_conflicting_columns(table(spark, rows))).select(
        "doc_id", *columns
    )
    assert_same_rows(
        result, [(n, *compute_rule_counts(text or "")) for n, text, _ in rows]
    )


def test_drops_spam_host_but_keeps_valid_pages_of_small_host(spark):
    def make_pages(host, num_valid, num_invalid):
        texts = [generate_text((host, n)) for n in range(num_valid)] + [
            "too short"
        ] * num_invalid
        return [(text, host) for text in texts]

    baseline_pages = [
        page
        for n in range(30)
        for page in make_pages(f"usual{n}", 18 + n % 3, 2 - n % 3)
    ]
    all_pages = (
        baseline_pages
        + make_pages("spam", 5, 45)
        + make_pages("unlucky", 1, 2)
        + make_pages(None, 1, 0)
    )
    rows = [(n, *page) for n, page in enumerate(all_pages)]
    expected = [row for row in rows if row[1] != "too short" and row[2] != "spam"]
    assert_same_rows(drop_rejected(table(spark, rows)), expected)


def test_url_variants_are_grouped_by_normalised_domain(spark):
    # The URLs and the password are synthetic test data.
    urls_by_host = {
        "a.example": [
            "https://WWW.A.example/x",
            "http://u:p@a.example.:80?to=@b",
            " a.example/y",
        ],
        "blog.a.example": ["//blog.a.example#top"],
        "[::1]": ["http://[::1]:8080/"],
        None: [None, "", "file:///page.html"],
    }
    rows = [
        (1, "too short", url) for variants in urls_by_host.values() for url in variants
    ]
    docs = table(spark, rows, "doc_id bigint, text string, url string")
    hosts = apply_rules(docs, extract_domain(docs["url"])).select(
        "host", "host_documents"
    )
    assert dict(hosts.collect()) == {
        host: len(variants) for host, variants in urls_by_host.items()
    }


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 20_000)
    failures = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    rows = zip(doc_counts.tolist(), failures.tolist())
    hosts = table(spark, rows, "host_documents bigint, host_failures bigint")
    assert fit_beta_prior(hosts) == pytest.approx((2, 8), rel=0.1)
