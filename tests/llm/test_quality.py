"""Tests for the byte-level quality classifier. The low-quality texts are deliberately synthetic."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from flowlytics.llm import quality
from flowlytics.llm.quality import drop_low_quality, score_quality, train_network
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    add_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, label int"


def junk(count: int, seed: int) -> str:
    return "$$$ ".join(words(count, seed))


@pytest.fixture(scope="module")
def training(spark):
    texts = [(prose if doc_id % 4 else junk)(40, doc_id) for doc_id in range(80)]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(80)] + [
        (None, 1),
        (3, None),
        (5, 7),
        (999, 0),
    ]
    return documents(spark, texts), spark.createDataFrame(labels * 2, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def network(training):
    return train_network(*training, steps=120)


def test_classifies_unseen_texts(spark, network):
    docs_df = documents(
        spark,
        [(prose if doc_id % 2 else junk)(60, 1000 + doc_id) for doc_id in range(40)],
    )
    assert collect_sorted_rows(
        score_quality(docs_df, network), "doc_id", "predicted"
    ) == [(doc_id, doc_id % 2) for doc_id in range(40)]
    filtered_df = drop_low_quality(add_conflicting_columns(docs_df, "score"), network)
    assert collect_sorted_rows(filtered_df, "doc_id", "score") == [
        (doc_id, "mine") for doc_id in range(1, 40, 2)
    ]


def test_clean_prefix_does_not_mask_low_quality_text(spark, network):
    docs_df = documents(spark, [prose(20_000, 1) + junk(200_000, 2), prose(220_000, 1)])
    assert collect_sorted_rows(
        score_quality(docs_df, network), "doc_id", "predicted"
    ) == [(0, 0), (1, 1)]


@pytest.mark.parametrize("length", [0, 1, 255, 256, 257, 496, 497, 5000])
def test_chunks_cover_every_byte_ngram(length):
    def get_ngrams(symbols) -> set:
        return set(
            zip(*(symbols[i:] for i in range(quality.FILTER_WIDTH)), strict=False)
        )

    text = np.random.default_rng(length).bytes(length)
    chunks, offsets = quality._split_into_chunks(pa.array([b"before", text, b"after"]))
    chunk_ngrams = set().union(
        *(get_ngrams(chunk.tolist()) for chunk in chunks[offsets[1] : offsets[2]])
    )
    assert {ngram for ngram in chunk_ngrams if max(ngram) < 256} == get_ngrams(text)


def test_scores_match_reference_forward_pass(spark, network):
    def compute_logit(chunk: bytes) -> float:
        def is_repeat(end: int) -> bool:
            return end > 8 and chunk[end - 8 : end] in chunk[max(end - 32, 0) : end - 1]

        symbols = [257 if is_repeat(i + 1) else byte for i, byte in enumerate(chunk)]
        symbols += [256] * (256 - len(chunk))
        windows = (symbols[i : i + 4] for i in range(253))
        pooled = np.max(
            [network.filters[range(4), window].sum(0) for window in windows], axis=0
        )
        activations = np.maximum(pooled @ network.hidden + network.hidden_bias, 0)
        return (activations @ network.output + network.output_bias).item()

    def compute_score(text: bytes) -> float:
        last_start = max(len(text) - 256, 0)
        mean_logit = np.mean(
            [
                compute_logit(text[i : i + 256])
                for i in {*range(0, last_start, 240), last_start}
            ]
        )
        return 1 / (1 + np.exp(-mean_logit))

    texts = [
        "",
        "ja " * 40,
        prose(70, 1),
        prose(40, 2) + junk(30, 3),
        *EDGE_CASE_TEXTS[4:7],
    ]
    scored_rows = collect_sorted_rows(
        score_quality(documents(spark, texts), network), "doc_id", "score"
    )
    expected = [compute_score(text.encode()) for text in texts]
    assert [score for _, score in scored_rows] == pytest.approx(
        expected, rel=1e-3, abs=1e-9
    )


def test_training_samples_from_all_chunks_of_untruncated_documents(spark, monkeypatch):
    texts = [
        "".join(chr(33 + i) * 240 for i in range(start, start + 40))
        for start in (0, 40)
    ]
    labels_df = spark.createDataFrame([(0, 0), (1, 1)], LABELS_SCHEMA)
    seen_first_bytes = set()
    original_gradients = quality._gradients

    def spy_gradients(network, chunks, labels):
        seen_first_bytes.update(chunks[:, 0].tolist())
        return original_gradients(network, chunks, labels)

    monkeypatch.setattr(quality, "_gradients", spy_gradients)
    train_network(documents(spark, texts), labels_df, max_bytes=9600, steps=20)
    assert not seen_first_bytes
    train_network(documents(spark, texts), labels_df, max_bytes=9601, steps=20)
    assert seen_first_bytes >= {
        ord(text[i]) for text in texts for i in range(0, 9600 - 256, 240)
    }


def test_gradients_match_finite_differences(network):
    float64_network = quality.ByteNetwork(
        *(0.3 * weights.astype(float) for weights in vars(network).values())
    )
    rng = np.random.default_rng(1)
    chunks = rng.integers(256, size=(4, quality.CHUNK_BYTES))
    labels = np.array([0, 1, 1, 0])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        perturbed = replace(
            float64_network, **{name: vars(float64_network)[name] + delta}
        )
        _, logits = perturbed.head(perturbed.responses(chunks).max(axis=0))
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in quality._gradients(float64_network, chunks, labels).items():
        step = 1e-8 * rng.standard_normal(gradient.shape)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert (gradient * step).sum() == pytest.approx(
            central_difference, rel=1e-3, abs=1e-14
        )


def test_edge_case_rows_are_scored_independently(spark, network):
    docs_df = documents(spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS))
    scored_rows = collect_sorted_rows(
        score_quality(add_conflicting_columns(docs_df, "score"), network),
        "text",
        "score",
    )
    assert len(scored_rows) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    score_by_text = dict(scored_rows)
    assert all(
        score == pytest.approx(score_by_text[text]) for text, score in scored_rows
    )
    assert score_by_text[None] == pytest.approx(score_by_text[""])


def test_training_is_independent_of_row_order(training):
    docs_df, labels_df = training
    expected = train_network(docs_df, labels_df, max_documents=30, steps=5)
    shuffled_df = add_conflicting_columns(
        docs_df.union(docs_df).repartition(5), "label", "bytes"
    )
    actual = train_network(
        shuffled_df, labels_df.repartition(2), max_documents=30, steps=5
    )
    assert all(map(np.array_equal, vars(expected).values(), vars(actual).values()))


@pytest.mark.parametrize(("labels", "share"), [([], 1 / 2), ([(0, 1)], 2 / 3)])
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, share
):
    docs_df = documents(spark, [None, "text"])
    network = train_network(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert (
        collect_sorted_rows(score_quality(docs_df, network), "score")
        == [(pytest.approx(share),)] * 2
    )
    assert collect_sorted_rows(score_quality(documents(spark, []), network)) == []
