"""Tests for the grouped prefix join against a brute-force reference, on synthetic near-duplicates."""

import random

import pyarrow as pa
import pytest

from flowlytics.llm import jaccard_join
from flowlytics.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from flowlytics.llm.words import hash_shingles
from flowlytics.session import temporary_settings
from tests.llm.all_pairs import all_links, brute_force_clusters, shingles
from tests.llm.support import (
    LARGE_SCALE_CONFIG,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    add_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows


def generate_near_duplicates(seed: int) -> list[str | None]:
    """Generate groups of variants above and below the threshold, transitive chains and edge cases."""
    rng = random.Random(seed)
    common_words = words(6, 0)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A b", "a\tB ", "b a", "É", "é"]
    for group in range(8):
        variants = [words(rng.choice([8, 40, 120]), 10 * seed + group) + common_words]
        for _ in range(70 if group == 0 else 12):
            variant = list(rng.choice(variants))
            for _ in range(rng.choice([0, 1, 1, 1, 2, 4])):
                pos = rng.choice([0, len(variant) - 1, rng.randrange(len(variant))])
                variant[pos : pos + rng.randint(0, 1)] = words(
                    rng.randint(0, 1), rng.randrange(30)
                )
            variants.append(variant)
        texts += map(" ".join, variants)
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 60))) for _ in range(60)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("size", [1, 3, 5])
def test_hashing_preserves_shingle_overlap(size):
    texts = [text or "" for text in generate_near_duplicates(size)[:120]]
    hashes, offsets = hash_shingles(pa.array([text.encode() for text in texts]), size)
    hashed = {
        doc_id: frozenset(hashes[offsets[doc_id] : offsets[doc_id + 1]])
        for doc_id in range(len(texts))
    }
    unhashed = {doc_id: shingles(text, size) for doc_id, text in enumerate(texts)}
    assert offsets[-1] == sum(map(len, unhashed.values()))
    assert all_links(hashed, 1) == all_links(unhashed, 1)


@pytest.mark.parametrize(
    ("similarity", "settings"),
    [
        (SimilarityConfig(3, 90), {}),
        (SimilarityConfig(5, 80, block_documents=4), {}),
        (SimilarityConfig(2, 85, block_shingles=500), LARGE_SCALE_CONFIG),
    ],
)
def test_clusters_match_brute_force(spark, similarity, settings):
    texts = generate_near_duplicates(similarity.percent)
    with temporary_settings(spark, settings):
        actual = collect_sorted_rows(
            cluster_near_duplicates(documents(spark, texts), similarity)
        )
    assert actual == brute_force_clusters(texts, similarity)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = generate_near_duplicates(7)
    pairs_df, membership_df = find_similar_pairs(
        documents(spark, texts), SimilarityConfig(3, 75, block_documents=9)
    )

    shingle_sets = [shingles(text, 3) for text in texts]
    canonical_ids = [
        shingle_sets.index(s) if s else doc_id for doc_id, s in enumerate(shingle_sets)
    ]
    assert collect_sorted_rows(membership_df) == list(enumerate(canonical_ids))
    assert collect_sorted_rows(pairs_df) == all_links(
        {doc_id: shingle_sets[doc_id] for doc_id in sorted(set(canonical_ids))}, 75
    )


def test_edge_count_is_linear_in_cluster_size(spark):
    base_text = prose(150, 1)
    texts = [f"{base_text} {word}" for word in words(1500, 2)] + [base_text] * 1500
    join = jaccard_join._JaccardJoin(
        documents(spark, texts), SimilarityConfig(block_documents=50)
    )
    star_edges = collect_sorted_rows(join.stars())
    assert len(star_edges) < 1600 and len({root for _, root in star_edges}) == 1


def test_keeps_one_row_per_cluster_with_edge_case_ids_and_conflicting_columns(spark):
    long_doc_words = words(60_000, 1)
    short_doc_words = words(9, 2)
    rows = [
        (-5, " ".join(long_doc_words[1:])),
        (2**62, " ".join(long_doc_words)),
        (3, " ".join(short_doc_words)),
        (4, " ".join(short_doc_words[:-1])),
        (5, " ".join(short_doc_words[:-2])),
        *[(6, "repeated row")] * 2,
        (7, "a lesser text"),
        (7, "the greater text"),
        (8, None),
        (9, None),
        (None, "repeated row"),
    ]
    ids, texts = zip(*rows, strict=True)
    docs_df = add_conflicting_columns(
        documents(spark, texts, ids), "size", "row", "component_id", "count"
    )
    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    actual = collect_sorted_rows(deduplicated_df, "doc_id", "text")
    assert [doc_id for doc_id, _ in actual] == [None, -5, 3, 5, 6, 7, 8, 9]
    assert (7, "the greater text") in actual


def test_empty_input_returns_no_clusters(spark):
    assert collect_sorted_rows(cluster_near_duplicates(documents(spark, []))) == []
