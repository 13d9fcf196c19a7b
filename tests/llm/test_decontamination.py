"""Test spaced seeds against brute-force window matching. Benchmark items and leaks are synthetic."""

import random
import re
from itertools import combinations, groupby, product

import pytest

from flowlytics.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from flowlytics.session import temporary_settings
from tests.llm.support import (
    LARGE_SCALE_CONFIG,
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    prose,
    add_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows


def items(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def get_contamination_flags(spark, texts, benchmark_texts) -> list[bool]:
    flagged_df = flag_contaminated(
        documents(spark, texts), items(spark, benchmark_texts)
    )
    return [
        flag for _, flag in collect_sorted_rows(flagged_df, "doc_id", "contaminated")
    ]


def brute_force_longest_overlap(doc_words: list[str], item_words: list[str]) -> int:
    window_size = min(len(item_words), 13)
    covered = set()
    for doc_start, item_start in product(
        range(len(doc_words) - window_size + 1),
        range(len(item_words) - window_size + 1),
    ):
        matches = [
            doc_start + i
            for i in range(window_size)
            if doc_words[doc_start + i] == item_words[item_start + i]
        ]
        if window_size - len(matches) <= (window_size >= 8) + (window_size >= 13):
            covered.update(range(matches[0], matches[-1] + 1))
    spans = groupby(range(len(doc_words)), covered.__contains__)
    return max(
        (len(list(positions)) for is_covered, positions in spans if is_covered),
        default=0,
    )


def longest(spark, texts, benchmark_texts) -> list[tuple]:
    flagged_df = flag_contaminated(
        documents(spark, texts), items(spark, benchmark_texts)
    )
    return [
        row[1:]
        for row in collect_sorted_rows(flagged_df, "doc_id", "overlap_words", "item_id")
    ]


def test_matches_with_two_substitutions_but_not_three(spark):
    item = words(13, 1)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("x" if i in positions else word for i, word in enumerate(item))
        for positions in substitutions
    ]
    assert get_contamination_flags(spark, texts, [" ".join(item)]) == [
        len(positions) == 2 for positions in substitutions
    ]


def test_short_items_match_with_one_substitution_but_not_two(spark):
    benchmark_items = [words(length, length) for length in range(8, 13)]
    cases = [
        (item, replaced)
        for item in benchmark_items
        for n in range(3)
        for replaced in combinations(item, n)
    ]
    texts = [
        " ".join("x" if word in replaced else word for word in item)
        for item, replaced in cases
    ]
    assert get_contamination_flags(spark, texts, map(" ".join, benchmark_items)) == [
        len(replaced) < 2 for _, replaced in cases
    ]


def test_shortest_items_require_full_exact_match(spark):
    benchmark_texts = [None, "?", "What is the capital of Burkina Faso", "Ouagadougou"]
    texts = [
        f"{prose(9, 1)} {benchmark_texts[2]}?",
        "ouagadougou",
        benchmark_texts[2].replace("is", "was"),
        "?",
        None,
    ]
    assert longest(spark, texts, benchmark_texts) == [(7, 2), (1, 3), *[(0, None)] * 3]


def test_tokenizes_unspaced_scripts_by_character(spark):
    question = "一列火车每小时行驶八十公里，三个小时以后它一共行驶了多少公里？"
    texts = [f"例题quiz{question}答案", question.replace("八", "九"), question[::-1]]
    assert longest(spark, texts, [question]) == [(29, 0), (29, 0), (0, None)]


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_CONFIG])
def test_overlaps_match_brute_force(spark, settings):
    rng = random.Random(1)
    benchmark_items = [rng.choices("ab", k=length) for length in (6, 7, 8, 12, 13, 16)]
    texts = [rng.choices("ab", k=rng.randint(0, 40)) for _ in range(400)]
    overlaps_by_doc = [
        [brute_force_longest_overlap(text, item) for item in benchmark_items]
        for text in texts
    ]
    expected = [
        (max(lengths), lengths.index(max(lengths)) if any(lengths) else None)
        for lengths in overlaps_by_doc
    ]

    assert {item_id for _, item_id in expected} == {None, *range(6)}
    with temporary_settings(spark, settings):
        assert (
            longest(spark, map(" ".join, texts), map(" ".join, benchmark_items))
            == expected
        )


def test_excludes_unmatched_words_between_overlaps(spark):
    item = words(60, 1)
    text = " ".join([*item[:13], *words(34, 2), *item[47:]])
    overlaps_df = find_benchmark_overlaps(
        documents(spark, [text]), items(spark, [" ".join(item)])
    )
    assert collect_sorted_rows(overlaps_df) == [(0, 0, 0, 13, 0), (0, 0, 47, 60, 47)]


def test_long_run_of_zeros_produces_single_overlap(spark):
    overlaps_df = find_benchmark_overlaps(
        documents(spark, ["0 " * 50_000]), items(spark, ["0 " * 2000])
    )
    assert collect_sorted_rows(overlaps_df) == [(0, 0, 0, 50_000, 0)]


def test_locates_overlap_ignoring_case_and_punctuation(spark):
    item = words(40, 1)
    passage = ",\n".join(item[5:30]).upper()
    contaminated_text = f"{prose(100_000, 2)} «{passage}» {prose(4, 3)}"
    overlaps_df = find_benchmark_overlaps(
        documents(spark, [contaminated_text]), items(spark, [None, " ".join(item)])
    )

    assert collect_sorted_rows(overlaps_df) == [(0, 1, 100_000, 100_025, 5)]
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(overlaps_df)
    )


def test_flags_rows_with_null_or_duplicate_ids_independently(spark):
    item = prose(20, 1)
    benchmark_df = add_conflicting_columns(
        items(spark, ["", item, item, None]), "doc_id", "seed", "position"
    )
    docs_df = documents(
        spark, [item, item, "clean", item, "clean", None], [1, 1, 1, None, None, 2]
    )
    docs_df = add_conflicting_columns(docs_df, "row_key", "longest", "item_id", "seed")

    actual = collect_sorted_rows(
        flag_contaminated(docs_df, benchmark_df), "doc_id", "overlap_words", "item_id"
    )
    assert actual == [
        (None, 0, None),
        (None, 20, 1),
        (1, 0, None),
        *[(1, 20, 1)] * 2,
        (2, 0, None),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (None, "clean"),
        (1, "clean"),
        (2, None),
    ]


def test_empty_inputs_flag_no_documents(spark):
    assert get_contamination_flags(spark, EDGE_CASE_TEXTS, []) == [False] * len(
        EDGE_CASE_TEXTS
    )
    assert get_contamination_flags(spark, [], [prose(20, 1)]) == []


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SpacedSeeds(masks=("111111",))
