"""Tests for the models on held-out data. The texts with known topics are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import combinations, islice, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowlytics.analytics.contacts import MESSAGE_COUNTS, RUN_COUNTS
from flowlytics.functions.dates import timestamp_literal
from flowlytics.models.answer_categories import classify_answers, predict_categories
from flowlytics.models.delivery_failure import (
    predict_failure_probabilities,
    predict_delivery_failure,
)
from flowlytics.models.run_response import (
    predict_run_response,
    predict_response_probabilities,
)
from flowlytics.models.segments import assign_engagement_segments, segment_contacts
from flowlytics.models.topics import NO_TOPIC, inbox_topics
from flowlytics.plain_sql import plain_sql
from flowlytics.programme import TRAINING_CUTOFF
from flowlytics.sources.tables import read_table
from tests.support import (
    at,
    make_df,
    write_landing_tables,
    message,
    read_parquet_records,
    collect_sorted_rows,
    make_run,
    run_sql,
)

COUNT_COLUMNS = [*RUN_COUNTS, *MESSAGE_COUNTS]


def assert_beats_baseline(
    scores: list[tuple], base_rate: float, least_auc: float
) -> None:
    _, labels, probabilities = map(np.array, zip(*scores, strict=True))
    assert len(scores) >= 500 and 0 < probabilities.min() and probabilities.max() < 1

    mean_positive_rank = pd.Series(probabilities).rank()[labels].mean()
    assert (mean_positive_rank - (labels.sum() + 1) / 2) / (~labels).sum() >= least_auc

    def log_loss(probability):
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    assert log_loss(probabilities) < log_loss(base_rate)


@pytest.fixture(scope="module")
def run_scores(spark, sample_dir):
    return collect_sorted_rows(predict_run_response(spark, sample_dir))


@pytest.fixture(scope="module")
def message_scores(spark, sample_dir):
    return collect_sorted_rows(predict_delivery_failure(spark, sample_dir))


def test_response_model_scores_all_holdout_runs_and_beats_baseline(
    sample_dir, run_scores
):
    runs_pdf = run_sql(sample_dir, plain_sql("latest_runs")).to_pandas()
    is_holdout = runs_pdf["created_on"] >= TRAINING_CUTOFF
    train_pdf = runs_pdf[~is_holdout & (runs_pdf["modified_on"] < TRAINING_CUTOFF)]

    assert [id for id, *_ in run_scores] == sorted(runs_pdf[is_holdout]["id"])
    assert_beats_baseline(run_scores, train_pdf["responded"].mean(), least_auc=0.65)


def test_run_scores_are_independent_of_holdout_labels_and_partitioning(
    spark, sample_dir, run_scores
):
    is_holdout = F.col("modified_on") >= timestamp_literal(TRAINING_CUTOFF)
    runs_df = read_table(spark, sample_dir, "flow_runs").repartition(5)
    flipped_df = runs_df.withColumn("responded", F.col("responded") != is_holdout)
    scores_df = predict_response_probabilities(
        flipped_df, read_table(spark, sample_dir, "contacts"), TRAINING_CUTOFF
    )
    assert collect_sorted_rows(scores_df) == [
        (id, not label, probability) for id, label, probability in run_scores
    ]


def test_failure_model_scores_holdout_messages_with_known_outcome_and_beats_baseline(
    sample_dir, message_scores
):
    sent_pdf = run_sql(sample_dir, plain_sql("distinct_messages")).to_pandas()
    sent_pdf = sent_pdf[
        (sent_pdf["direction"] == "out") & ~sent_pdf["status"].isin(["queued", None])
    ]
    is_holdout = sent_pdf["created_on"] >= TRAINING_CUTOFF

    assert [id for id, *_ in message_scores] == sorted(sent_pdf[is_holdout]["id"])
    assert_beats_baseline(
        message_scores, sent_pdf[~is_holdout]["has_failed"].mean(), least_auc=0.62
    )


def test_message_scores_do_not_leak_own_or_future_statuses(
    spark, sample_dir, message_scores
):
    messages_df = read_table(spark, sample_dir, "messages")
    timestamps = dict(collect_sorted_rows(messages_df, "id", "created_on"))
    cutoff = sorted(timestamps[id] for id, *_ in message_scores)[300]
    status = F.when(
        F.col("created_on") < timestamp_literal(cutoff), F.col("status")
    ).otherwise("failed")
    rescored_df = predict_failure_probabilities(
        messages_df.withColumn("status", status), TRAINING_CUTOFF
    )

    probabilities = dict(collect_sorted_rows(rescored_df, "id", "probability"))
    assert all(
        probabilities[id] == probability
        for id, _, probability in message_scores
        if timestamps[id] <= cutoff
    )


def test_answer_classifier_meets_holdout_accuracy_threshold(spark, sample_dir):
    answers = collect_sorted_rows(
        classify_answers(spark, sample_dir), "category", "predicted"
    )
    assert len(answers) >= 500
    assert np.mean([actual == predicted for actual, predicted in answers]) >= 0.85


def test_answer_classifier_handles_spelling_variants_and_unseen_questions(spark):
    def make_answered_run(id, label, value, category):
        return make_run(
            id,
            created_on=at(id),
            values={label: {"value": value, "category": category}},
        )

    train_answers = [
        ("acepta", "si", "Si"),
        ("acepta", "no", "No"),
        ("acepta", "no", "No"),
    ]
    holdout_answers = [
        ("acepta", " SÍ ", "?"),
        ("acepta", "si, claro", "?"),
        ("otra", "si", "?"),
    ]
    holdout_answers.append(("otra", "😀", "?"))
    runs = [
        make_answered_run(id, *answer)
        for id, answer in enumerate(train_answers + holdout_answers)
    ]
    predictions_df = predict_categories(make_df(spark, "flow_runs", runs), cutoff=at(3))
    assert collect_sorted_rows(predictions_df, "id", "predicted") == [
        (3, "Si"),
        (4, "Si"),
        (5, "Si"),
        (6, "No"),
    ]


def test_segments_are_compact_and_centroid_distances_are_correct(spark, sample_dir):
    counts_pdf = run_sql(sample_dir, plain_sql("contact_engagement")).to_pandas()
    segments_pdf = counts_pdf.merge(
        segment_contacts(spark, sample_dir).toArrow().to_pandas(), validate="1:1"
    )
    points = np.log1p(segments_pdf[COUNT_COLUMNS].to_numpy())
    segment_ids = segments_pdf["segment"].to_numpy()
    assert len(segments_pdf) == len(counts_pdf) and set(segment_ids) == set(range(5))

    centroids = np.array(
        [points[segment_ids == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(
        segments_pdf["distance"],
        centroid_distances[np.arange(len(points)), segment_ids],
    )
    assert (segments_pdf["distance"] ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2
    assert (centroid_distances.argmin(axis=1) == segment_ids).mean() >= 0.97


@pytest.mark.parametrize("different_points", [1, 5])
def test_uses_as_many_segments_as_distinct_points_allow(spark, different_points):
    run_counts = [0] * 200 + list(range(different_points))
    rows = [
        (str(n), run_count, 0, 0, 0, 0, 0) for n, run_count in enumerate(run_counts)
    ]
    segments_df = assign_engagement_segments(
        spark.createDataFrame(rows, ["contact_uuid", *COUNT_COLUMNS]), segments=5
    )
    segments, distances = zip(
        *collect_sorted_rows(segments_df, "segment", "distance"), strict=True
    )
    assert set(segments) == set(range(different_points))
    assert max(distances) == pytest.approx(0)


def test_recovers_known_topics(spark, tmp_path, out):
    topic_words = [
        "cita clinica doctora consulta fecha lunes".split(),
        "saldo recarga pesos pago credito tarjeta".split(),
        "dolor fiebre sangrado mareo cabeza tos".split(),
    ]
    rng = random.Random(1)
    texts = [
        " ".join(["hola"] * (n % 2) + rng.sample(topic_words[n % 3], 4))
        for n in range(300)
    ]
    texts += ["?", "", None, "irrepetible"]
    inbox = [
        message(id, 0, "in", folder="inbox", text=text) for id, text in enumerate(texts)
    ]
    topics_df = inbox_topics(
        spark,
        write_landing_tables(tmp_path, messages=inbox * 2),
        str(out),
        topics=3,
        keywords=6,
    )

    message_counts = {
        frozenset(words.split()): n
        for words, n in collect_sorted_rows(topics_df, "keywords", "messages")
    }
    assert message_counts == {frozenset(): 4} | {
        frozenset(words): 100 for words in topic_words
    }
    label_counts_by_topic = defaultdict(Counter)
    for row in read_parquet_records(out / "inbox_topics.parquet"):
        label_counts_by_topic[row["topic"]][row["id"] % 3] += 1
    assert label_counts_by_topic.pop(NO_TOPIC).total() == 4
    assert [len(label_counts) for label_counts in label_counts_by_topic.values()] == [
        1,
        1,
        1,
    ]


def generate_words(prefix: str, count: int) -> list[str]:
    return [
        "".join((prefix, *letters))
        for letters in islice(product("abcdefgh", repeat=5), count)
    ]


def extract_topics(
    spark, data_dir, documents: list[list[str]], **options
) -> list[tuple]:
    inbox = [
        message(id, 0, "in", folder="inbox", text=" ".join(tokens))
        for id, tokens in enumerate(documents)
    ]
    topics_df = inbox_topics(
        spark, write_landing_tables(data_dir, messages=inbox), **options
    )
    return collect_sorted_rows(topics_df, "topic", "messages", "keywords")


def test_recovers_each_imbalanced_topic_once_despite_shared_filler_words(
    spark, tmp_path
):
    rng = random.Random(1)
    filler_words = generate_words("filler", 6)
    topic_sizes = {"cita": 1500, "pago": 400, "tos": 120, "alta": 60}
    documents = [
        rng.sample(generate_words(topic, 12), 4)
        + rng.sample(filler_words, rng.randint(1, 4))
        for topic, size in topic_sizes.items()
        for _ in range(size)
    ]
    topics = extract_topics(spark, tmp_path, documents)
    assert [({word[:-5] for word in words.split()}, n) for _, n, words in topics] == [
        ({topic}, size) for topic, size in topic_sizes.items()
    ]


def test_recovers_topic_when_vocabulary_exceeds_20000_words(spark, tmp_path):
    rng = random.Random(1)
    topic_words = generate_words("zeta", 8)
    noise_words = generate_words("ruido", 24_000) * 2
    rng.shuffle(noise_words)
    documents = [
        noise_words[offset : offset + 24] for offset in range(0, len(noise_words), 24)
    ]
    documents += [rng.sample(topic_words, 4) for _ in range(400)] + [["zzz"]] * 2
    topics = extract_topics(spark, tmp_path, documents)

    assert [set(words.split()) for *_, words in topics].count(set(topic_words)) == 1
    assert NO_TOPIC not in [topic for topic, *_ in topics]


def test_sample_topics_are_distinct_and_none_dominates(spark, sample_dir):
    topics = collect_sorted_rows(inbox_topics(spark, sample_dir), "keywords", "share")
    keywords = [set(words.split()) for words, _ in topics]
    assert len(topics) >= 10 and max(share for _, share in topics) < 0.35
    assert max(len(left & right) for left, right in combinations(keywords, 2)) <= 3


def test_identical_texts_produce_single_topic(spark, tmp_path):
    inbox = [message(id, 0, "in", folder="inbox", text="hola") for id in range(3)]
    topics_df = inbox_topics(spark, write_landing_tables(tmp_path, messages=inbox))
    assert collect_sorted_rows(topics_df) == [(0, 3, 1.0, "hola", "hola")]


@pytest.mark.parametrize(
    "job",
    [
        predict_run_response,
        predict_delivery_failure,
        classify_answers,
        segment_contacts,
        inbox_topics,
    ],
)
def test_models_handle_edge_case_and_empty_tables(spark, awkward_dir, empty_dir, job):
    rows = collect_sorted_rows(job(spark, awkward_dir))
    assert rows and all(None not in row for row in rows)
    assert collect_sorted_rows(job(spark, empty_dir)) == []
