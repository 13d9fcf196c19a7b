"""Tests for rank-order language profiles against reference n-gram counts, on synthetic sentences."""

from collections import Counter

import pytest

from flowlytics.llm.language import identify_languages, learn_profiles
from tests.llm.support import EDGE_CASE_TEXTS, documents, add_conflicting_columns
from tests.support import collect_sorted_rows

PROFILE_SIZE = 150
TRAINING_SAMPLES = [
    (
        "en",
        "The children walked through the woods and then they thought of their home.",
    ),
    ("en", "What is the weather like this evening, and which way should we go?"),
    ("de", "Die Kinder gingen durch den Wald und dachten dann an ihr schönes Zuhause."),
    ("ru", "Дети шли через лес, а потом вспомнили о своём доме."),
    ("ru", None),
    (None, "zzzz zzzz"),
    ("digits", "123 456"),
]


def build_ngram_profile(*texts: str | None) -> list[str]:
    counts = Counter()
    for text in texts:
        words = "".join(
            char if char.isalpha() else " " for char in (text or "").lower()
        ).split()
        padded = "".join(f" {word}" for word in words) + "  "
        counts.update(
            padded[i : i + n] for i in range(len(padded) - 2) for n in (1, 2, 3)
        )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :PROFILE_SIZE
    ]


def nearest(text: str | None) -> tuple:
    doc_profile = build_ngram_profile(text)
    distances = []
    for language in ("de", "en", "ru"):
        lang_profile = build_ngram_profile(
            *(sample for label, sample in TRAINING_SAMPLES if label == language)
        )
        rank_diffs = (
            abs(lang_profile.index(g) - rank) if g in lang_profile else PROFILE_SIZE
            for rank, g in enumerate(doc_profile)
        )
        distances.append((sum(rank_diffs), language))
    distance, language = min(distances)
    return (
        (language, pytest.approx(1 - distance / len(doc_profile) / PROFILE_SIZE))
        if doc_profile
        else ("und", 0)
    )


@pytest.fixture(scope="module")
def profiles(spark):
    training_df = spark.createDataFrame(TRAINING_SAMPLES, "lang string, text string")
    return learn_profiles(
        add_conflicting_columns(training_df, "gram", "count"), PROFILE_SIZE
    )


def test_predictions_match_reference_out_of_place_distance(spark, profiles):
    texts = [
        "THE WEATHER at home",
        "und dann die Kinder",
        "через дом",
        "12 + 3!",
        *EDGE_CASE_TEXTS,
    ] * 2
    docs_df = add_conflicting_columns(documents(spark, texts), "lang", "score", "best")
    predictions_df = identify_languages(docs_df, profiles)

    actual = [
        row[1:]
        for row in collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "score")
    ]
    assert actual == [nearest(text) for text in texts]
    assert [language for language, _ in actual[:7]] == [
        "en",
        "de",
        "ru",
        "und",
        "und",
        "und",
        "und",
    ]
    assert predictions_df.columns == [*docs_df.columns, "lang_pred"]


def test_long_text_is_not_truncated(spark, profiles):
    text = f"{TRAINING_SAMPLES[0][1]} " * 2000 + f"{TRAINING_SAMPLES[2][1]} " * 40_000
    predictions_df = identify_languages(documents(spark, [text], [None]), profiles)
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred") == [(None, "de")]


def test_ties_are_broken_alphabetically(spark):
    tied_df = spark.createDataFrame(
        [("b", "same"), ("a", "same")], "lang string, text string"
    )
    assert (
        collect_sorted_rows(
            identify_languages(tied_df, learn_profiles(tied_df)), "lang_pred"
        )
        == [("a",)] * 2
    )


def test_empty_training_set_predicts_undetermined(spark, profiles):
    empty_df = spark.createDataFrame([], "lang string, text string")
    predictions_df = identify_languages(
        documents(spark, ["text"]), learn_profiles(empty_df)
    )
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("und", 0)]
    assert collect_sorted_rows(identify_languages(empty_df, profiles)) == []
