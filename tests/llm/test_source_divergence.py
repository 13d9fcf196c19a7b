"""Tests for the source divergence audit against a brute-force reference, on synthetic data."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from flowlytics.llm.source_divergence import (
    DEFAULT_AUDIT,
    AuditConfig,
    parts_per_billion,
    source_divergences,
)
from flowlytics.session import temporary_settings
from tests.llm.support import (
    LARGE_SCALE_CONFIG,
    EDGE_CASE_TEXTS,
    prose,
    add_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows


def run_divergence_audit(
    spark, rows: list[tuple], config: AuditConfig = DEFAULT_AUDIT
) -> list[tuple]:
    docs_df = spark.createDataFrame(rows, "lang string, source string, text string")
    return collect_sorted_rows(
        source_divergences(
            add_conflicting_columns(docs_df, "term", "shard", "counts"), config
        )
    )


def brute_force_divergences(rows: list[tuple], config: AuditConfig) -> list[tuple]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in ([value or "" for value in row] for row in rows):
        terms = re.findall(rb"[a-z\x80-\xff]+", text.encode().lower())
        term_counts[lang][source].update(terms)
        doc_freqs[lang].update(set(terms))
    vocabularies = {
        lang: [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= config.min_documents
        ]
        for lang in term_counts
    }
    return sort_rows(
        (lang, *row)
        for lang in term_counts
        for row in compute_expected_findings(
            term_counts[lang], vocabularies[lang], config
        )
    )


def compute_expected_findings(
    counts_by_source: dict[str, Counter], vocabulary: list[bytes], config: AuditConfig
):
    def compute_distribution(counts: Counter) -> dict:
        total = sum(counts[term] + config.smoothing for term in vocabulary)
        return {
            term: 1 + 10**9 * (counts[term] + config.smoothing) // total
            for term in vocabulary
        }

    def compute_term_divergences(p: dict, q: dict) -> dict:
        return {
            term: (p[term] - q[term]) ** 2 // (p[term] + q[term]) for term in vocabulary
        }

    baseline_dist = compute_distribution(sum(counts_by_source.values(), Counter()))
    for source, counts in counts_by_source.items():
        source_dist = compute_distribution(counts)
        pair_divergences = {
            other.encode(): sum(
                compute_term_divergences(
                    source_dist, compute_distribution(counts_by_source[other])
                ).values()
            )
            for other in counts_by_source.keys() - {source}
        }
        term_divergences = compute_term_divergences(source_dist, baseline_dist)
        overrepresented = {
            term: term_divergences[term]
            for term in vocabulary
            if counts[term] and source_dist[term] > baseline_dist[term]
        }
        for finding_type, scores, limit in (
            ("pair", pair_divergences, None),
            ("term", overrepresented, config.top_terms),
        ):
            ranked = sorted((-score, item) for item, score in scores.items())[:limit]
            for rank, (neg_score, item) in enumerate(ranked, 1):
                yield source, finding_type, item.decode(), -neg_score, rank


@pytest.mark.parametrize(
    ("audit", "settings"),
    [
        (DEFAULT_AUDIT, {}),
        (AuditConfig(3, 1, 2, entries_at_once=12), LARGE_SCALE_CONFIG),
    ],
)
def test_matches_brute_force_on_random_texts(spark, audit, settings):
    rng = random.Random(1)
    terms = [
        *prose(70, 1).split(),
        "Él",
        "él",
        "THE",
        "the",
        "日本",
        "😀",
        "￮",
        "x2y",
        "it's",
    ]
    rows = [
        (
            rng.choice(["en", "en", "es", None]),
            rng.choice(["hot"] * 4 + ["a", "B", "😀", "￮", "", None]),
            rng.choice([" ", ", ", "\n", "_"]).join(
                rng.choices(terms, k=rng.randint(0, 20))
            ),
        )
        for _ in range(300)
    ]
    expected = brute_force_divergences(rows, audit)
    assert {row[2] for row in expected} == {"pair", "term"}
    with temporary_settings(spark, settings):
        assert run_divergence_audit(spark, rows, audit) == expected


def test_handles_many_sources_with_sparse_term_counts(spark):
    rng = random.Random(2)
    terms = [a + b for a in "abcdefghij" for b in "klmnopqrst"]
    rows = [
        ("en", f"s{i % 40}", " ".join(rng.choices(terms, k=i % 8))) for i in range(120)
    ]
    config = AuditConfig(min_documents=2, entries_at_once=500)
    assert run_divergence_audit(spark, rows, config) == brute_force_divergences(
        rows, config
    )


def test_handles_edge_case_texts_duplicate_rows_and_sources_without_terms(spark):
    rows = [
        ("odd", f"source {i % 3}", text) for i, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    rows += [
        ("odd", "mute", "12 34"),
        ("odd", "long", "x y " * 700_000),
        ("one", "only", "x"),
    ]
    assert run_divergence_audit(
        spark, rows, AuditConfig(min_documents=2)
    ) == brute_force_divergences(rows, AuditConfig(2))


def test_empty_vocabulary_yields_zero_pairwise_divergence(spark):
    rows = [("en", "a", "rare"), ("en", "b", None)]
    assert run_divergence_audit(spark, rows) == [
        ("en", "a", "pair", "b", 0, 1),
        ("en", "b", "pair", "a", 0, 1),
    ]
    assert (
        run_divergence_audit(spark, [(None, None, None)])
        == run_divergence_audit(spark, [])
        == []
    )


def test_parts_per_billion_is_exact_for_large_counts():
    counts = [0, 1, 10**10 + 1, 7 * 10**14 + 3]
    total = 7 * 10**14 + 3
    assert parts_per_billion(np.array(counts), total).tolist() == [
        10**9 * n // total for n in counts
    ]
