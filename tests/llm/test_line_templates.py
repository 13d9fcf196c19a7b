"""Tests for boilerplate removal with line templates. All pages, names and addresses are synthetic."""

import random
from collections import Counter, defaultdict
from math import ceil

import pytest

from flowlytics.llm.line_templates import (
    DEFAULT_TREE,
    TemplateTree,
    drop_recurring_lines,
)
from flowlytics.session import temporary_settings
from tests.llm.support import (
    LARGE_SCALE_CONFIG,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows


def clean_texts(spark, texts, **options) -> list[str]:
    return [
        text
        for _, text in collect_sorted_rows(
            drop_recurring_lines(documents(spark, texts), **options)
        )
    ]


def get_line_features(line: str, tree: TemplateTree) -> frozenset:
    tokens = line.split()
    masked = ["<*>" if any(map(str.isdigit, token)) else token for token in tokens]
    tokens = masked if 2 * masked.count("<*>") <= len(tokens) else tokens
    leaf_key = (len(tokens), *tokens[: tree.depth])
    return frozenset(
        (leaf_key, position, token) for position, token in enumerate(tokens)
    )


def brute_force_drop_recurring_lines(texts: list[str], tree: TemplateTree) -> list[str]:
    lines = {
        (text, line) for text in texts for line in text.split("\n") if line.strip()
    }
    patterns = {get_line_features(line, tree) for _, line in lines}
    feature_counts = Counter(feature for pattern in patterns for feature in pattern)
    candidates = {}
    for pattern in patterns:
        constants_by_percent = ceil(
            (len(pattern) - tree.depth) * tree.constant_percent / 100
        )
        required_constants = tree.depth + max(constants_by_percent, tree.min_constants)
        if required_constants < len(pattern):
            min_count = sorted(map(feature_counts.get, pattern))[-required_constants]
            candidates[pattern] = frozenset(
                feature for feature in pattern if feature_counts[feature] >= min_count
            )
    template_support = {
        template: count
        for template, count in Counter(candidates.values()).items()
        if count > 1
    }

    def match_templates(line: str) -> list[tuple]:
        pattern = get_line_features(line, tree)
        matches = [template for template in template_support if template <= pattern]
        matches.sort(
            key=lambda template: (
                -template_support[template],
                [feature in template for feature in sorted(pattern)],
            )
        )
        supported_candidate = template_support.keys() & {candidates.get(pattern)}
        thresholds = [
            (template, tree.min_documents)
            for template in (pattern, *supported_candidate, *matches[:1])
        ]
        return thresholds + [(tuple(line.split()), 2)] * (
            len(pattern) > tree.passage_tokens
        )

    texts_by_template = defaultdict(set)
    for text, line in lines:
        for template, _ in match_templates(line):
            texts_by_template[template].add(text)

    def should_keep(line: str) -> bool:
        return all(
            len(texts_by_template[template]) < min_docs
            for template, min_docs in match_templates(line)
        )

    return ["\n".join(filter(should_keep, text.split("\n"))) for text in texts]


def test_drops_lines_that_differ_only_in_variable_fields(spark):
    bodies = [prose(30, seed) for seed in range(4)]
    pages = [
        f"Posted by {name} in the forum\n{body}\n201{i}-05-0{i} visit from 10.0.0.{i} was logged"
        for i, (name, body) in enumerate(
            zip(["ana", "eva", "zoe", "max"], bodies, strict=True)
        )
    ]
    assert clean_texts(spark, pages) == bodies
    assert clean_texts(spark, pages, keep_first=True) == [pages[0], *bodies[1:]]


def test_drops_long_passage_with_one_word_replaced(spark):
    passage = prose(70, 9).split()
    variants = [" ".join([*passage[:40], word, *passage[41:]]) for word in "abc"]
    pages = [f"{prose(9, i)}\n{variant}" for i, variant in enumerate(variants)]
    assert clean_texts(spark, pages) == [prose(9, i) for i in range(3)]


@pytest.mark.parametrize(("length", "gap"), [(27, 7), (80, 20), (20_000, 3)])
def test_drops_long_line_with_variable_tokens_throughout(spark, length, gap):
    def make_variant(name: str) -> str:
        tokens = prose(length, 9).split()
        return " ".join(name if i % gap == 2 else word for i, word in enumerate(tokens))

    pages = [
        f"{prose(9, i)}\n{make_variant(name)}"
        for i, name in enumerate(["ana", "eva", "zoe"])
    ]
    assert clean_texts(spark, pages) == [prose(9, i) for i in range(3)]


def test_drops_identical_line_over_fifty_words_shared_by_two_distinct_texts(spark):
    bodies = [f"{prose(60, 7)} {word}\n{prose(50, 8)}" for word in ("yes", "no")]
    pages = [f"{text}\n{prose(51, 9)}" for text in bodies]
    duplicates = [f"{prose(70, 6)}\n{prose(70, 6)}"] * 2
    assert clean_texts(spark, pages + duplicates) == bodies + duplicates


def test_keep_first_retains_only_first_occurrence_across_passage_variants(spark):
    passages = [prose(51, 8)] * 2 + [
        f"{prose(60, 9)} {word}" for word in ("yes", "no", "no")
    ]
    bodies = [prose(9, i) for i in range(5)]
    pages = [
        f"{text}\n{passage}" for text, passage in zip(bodies, passages, strict=True)
    ]
    assert clean_texts(spark, pages, keep_first=True) == [
        pages[0],
        bodies[1],
        pages[2],
        *bodies[3:],
    ]


@pytest.mark.parametrize(
    "lines",
    [
        [
            "In the morning we left early",
            "In the end nobody came back",
            "In the house it was cold",
        ],
        ["Posted by ana today", "Posted by ana today too", "Written by ana today"],
        ["I am happy", "I am leaving", "I am Spartacus"],
        ["It is not so late", "It is not so easy", "It is not so far"],
        ["1 2 3 apples", "4 5 6 apples", "7 8 9 apples"],
        ["only twice", "only twice", "\n".join(["often, but in one document"] * 5)],
        ["", " ", "\t"] * 3,
    ],
)
def test_preserves_non_boilerplate_lines(spark, lines):
    pages = [f"{prose(12, i)}\n{line}" for i, line in enumerate(lines)]
    assert clean_texts(spark, pages) == pages


@pytest.mark.parametrize(
    "others", [["red"], ["red"] * 3, ["red", "white", "new", "old"]]
)
def test_frequent_variable_value_does_not_split_template(spark, others):
    posts = [
        f"Posted by {name} in the forum under general news today"
        for name in ("a", "b", "c")
    ]
    pages = [f"Posted by a on my blog about cheap {kind} wine" for kind in others]
    assert clean_texts(spark, posts + pages)[:3] == [""] * 3


@pytest.mark.parametrize(
    ("tree", "settings"),
    [
        (DEFAULT_TREE, {}),
        (TemplateTree(block_tokens=40, passage_tokens=3), {}),
        (TemplateTree(1, 75, 2, min_constants=2, block_tokens=100), LARGE_SCALE_CONFIG),
    ],
)
def test_matches_brute_force_on_random_lines(spark, tree, settings):
    rng = random.Random(1)

    def generate_line() -> str:
        return " ".join(
            rng.choices(["a", "a", "b", "c", "dé", "x1", "22"], k=rng.randint(0, 11))
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 9))) for _ in range(250)
    ]
    texts += texts[:20]
    expected = brute_force_drop_recurring_lines(texts, tree)
    assert expected[:250] == brute_force_drop_recurring_lines(texts[:250], tree)
    assert 0.2 < sum(map(len, expected)) / sum(map(len, texts)) < 0.95
    with temporary_settings(spark, settings):
        assert clean_texts(spark, texts, tree=tree) == expected


def test_exact_duplicates_report_each_dropped_line_once(spark):
    pages = [f"{prose(9, seed)}\nAll rights reserved." for seed in (0, 0, 1, 2)]
    result_df = drop_recurring_lines(documents(spark, pages), report_as="dropped")
    assert [row["dropped"] for row in result_df.collect()] == [[1]] * 4


def test_preserves_edge_case_rows_and_exact_duplicates(spark):
    footer = "All rights reserved."
    long_text = "\n".join(prose(3, seed) for seed in range(20_000))
    rows = [(i % 4, text, text) for i, text in enumerate(EDGE_CASE_TEXTS * 3)]
    rows += [(None, footer, ""), (50, f"{footer}\r\n\nend", "\nend")] * 2
    rows += [(51, long_text.replace("\n", f"\n{footer}\n"), long_text)]
    ids, texts, expected = zip(*rows, strict=True)
    docs_df = add_conflicting_columns(
        documents(spark, texts, ids), "text_hash", "_lines", "line", "fields"
    )

    result_df = drop_recurring_lines(docs_df)
    assert result_df.columns == docs_df.columns
    assert collect_sorted_rows(result_df, "doc_id", "text") == sort_rows(
        zip(ids, expected, strict=True)
    )
    assert clean_texts(spark, []) == []
