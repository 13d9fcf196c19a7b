"""Brute-force reference for the similarity join that compares every pair of documents."""

from itertools import combinations

from flowlytics.llm.jaccard_join import SimilarityConfig


def shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    ngrams = frozenset(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    return ngrams or frozenset([tuple(words)] if words else [])


def all_links(shingle_sets: dict, threshold_percent: int) -> list[tuple]:
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
    )
    pairs = (
        (a, b, overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        for a, b, overlap in overlaps
        if overlap
    )
    return [pair for pair in pairs if 100 * pair[2] >= threshold_percent * pair[3]]


def brute_force_clusters(texts: list, similarity: SimilarityConfig) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(text, similarity.shingle_words)
        for doc_id, text in enumerate(texts)
    }
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b, *_ in all_links(shingle_sets, similarity.percent):
        min_label, max_label = sorted((components[a], components[b]))
        if min_label != max_label:
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in shingle_sets
    ]
