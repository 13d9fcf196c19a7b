"""Test the pipeline on sample documents plus edge cases, synthetic duplicates and benchmark leaks."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from flowlytics.llm.jaccard_join import DEFAULT_SIMILARITY
from flowlytics.llm.queries import WORD_TOKENIZER
from flowlytics.llm.tokens import load_tokenizer, resolve_tokenizer_path
from tests.llm.all_pairs import brute_force_clusters
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    unpacked,
    add_conflicting_columns,
)
from tests.support import read_parquet_records, collect_sorted_rows

FOOTER = "Sign up for the weekly letter from the editors"
ORIGINAL, EXACT_COPY, NEAR_COPY, JUNK, LEAK, ONLY_FOOTER, *WITH_FOOTER = range(
    10**6, 10**6 + 9
)
LONG_LINES, EDITED_COPY = 2 * 10**6, 2 * 10**6 + 1


def write_input_tables(input_dir, sample_dir: str, docs: pa.Table) -> str:
    for name in ("labels", "benchmark"):
        shutil.copyfile(f"{sample_dir}/{name}.parquet", input_dir / f"{name}.parquet")
    for name in ("score", "dropped_lines", "row_key"):
        docs = docs.append_column(name, pa.array(["mine"] * len(docs), pa.string()))
    pq.write_table(docs, input_dir / "documents.parquet")
    return str(input_dir)


@pytest.fixture(scope="module")
def stages(spark, sample_dir, tmp_path_factory):
    """Run the pipeline and return each stage's output rows."""
    sample = pq.read_table(f"{sample_dir}/documents.parquet")
    labeled_docs = sample.join(
        pq.read_table(f"{sample_dir}/labels.parquet"), "doc_id"
    ).sort_by("doc_id")
    clean_texts = [
        row["text"]
        for row in labeled_docs.to_pylist()
        if row["quality"] and row["n_chars"] > 1500
    ]
    unique_texts = [
        " ".join(reversed(text.split())) for text in dict.fromkeys(clean_texts)
    ]
    benchmark_words = (
        pq.read_table(f"{sample_dir}/benchmark.parquet")["text"][0].as_py().split()
    )
    paragraphs = [" ".join(text.split()[:70]) for text in unique_texts[10:16]]
    injected_texts = {
        LONG_LINES: "\n".join([*paragraphs, unique_texts[16][:150]]),
        EDITED_COPY: "\n".join([*paragraphs, unique_texts[17][:150]]),
        ORIGINAL: unique_texts[0],
        EXACT_COPY: unique_texts[0],
        NEAR_COPY: f"{unique_texts[0]} and the",
        JUNK: unique_texts[1].replace(" ", "$$$ "),
        LEAK: " ".join(
            [unique_texts[2], *benchmark_words[:7], "the", *benchmark_words[8:]]
        ),
        ONLY_FOOTER: unique_texts[3][:300],
        **{
            doc_id: f"{unique_texts[4 + i]}\n{FOOTER}"
            for i, doc_id in enumerate(WITH_FOOTER)
        },
        **{-1 - i: f"{unique_texts[8 + i]}\n{unique_texts[3][:300]}" for i in range(2)},
    }
    injected_rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text)}
        for doc_id, text in injected_texts.items()
    ]
    injected_rows += [
        {"doc_id": doc_id, "text": text}
        for text in EDGE_CASE_TEXTS
        for doc_id in (None, -9)
    ]
    docs = pa.concat_tables(
        [sample, pa.Table.from_pylist(injected_rows, sample.schema)]
    )

    work_dir = tmp_path_factory.mktemp("pipeline")
    corpus_pipeline.run(
        spark, write_input_tables(work_dir, sample_dir, docs), str(work_dir / "out")
    )
    return [
        read_parquet_records(work_dir / "out" / name)
        for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_removes_expected_documents(stages):
    remaining_ids = [set(range(ORIGINAL, ORIGINAL + 9))]
    remaining_ids += [
        remaining_ids[0] & {row["doc_id"] for row in rows} for rows in stages
    ]
    removed_ids = [
        before - after
        for before, after in zip(remaining_ids, remaining_ids[1:], strict=False)
    ]
    assert removed_ids == [
        {JUNK},
        {ONLY_FOOTER},
        {EXACT_COPY, NEAR_COPY},
        {LEAK},
        set(),
    ]
    assert len(stages[-1]) > 700


def test_removes_near_duplicate_after_line_deduplication(stages):
    raw, line_deduped, doc_deduped = (
        {row["doc_id"]: row["text"] for row in rows} for rows in stages[:3]
    )
    assert "\n" not in line_deduped[EDITED_COPY]
    assert LONG_LINES in doc_deduped and EDITED_COPY not in doc_deduped
    for texts in (raw, doc_deduped):
        remaining_texts = [
            texts[doc_id] for doc_id in doc_deduped if doc_id is not None
        ]
        clusters = brute_force_clusters(remaining_texts, DEFAULT_SIMILARITY)
        assert all(index == component for index, _, component in clusters)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, sample_dir, name, stage):
    sample = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    long_text = " ".join(reversed(" ".join(sample[:200]).split()))
    texts = [long_text, long_text, long_text, None, ""]
    doc_ids = [1, 1, None, 2, 3]
    docs_df = add_conflicting_columns(
        documents(spark, texts, doc_ids), "score", "kept", "root", "key"
    )
    result_df = stage(spark, docs_df, sample_dir)

    remaining_ids = [doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")]
    if name == "quality_classifier":
        assert remaining_ids in ([None, 1, 1], [None, 1, 1, 2, 3])
    else:
        assert remaining_ids == (
            [None, 1, 2, 3] if name == "ngram_jaccard_join" else [None, 1, 1, 2, 3]
        )
    if name == "bpe_encoding":
        assert collect_sorted_rows(result_df.where("doc_id > 1"), "n_tokens") == [
            (0,),
            (0,),
        ]
    else:
        assert result_df.columns == docs_df.columns and set(
            collect_sorted_rows(result_df)
        ) <= set(collect_sorted_rows(docs_df))


def test_keeps_duplicate_line_only_in_first_document(stages):
    rows_by_id = {row["doc_id"]: row for row in stages[1]}
    assert [FOOTER in rows_by_id[doc_id]["text"] for doc_id in WITH_FOOTER] == [
        True,
        False,
        False,
    ]
    assert all(
        rows_by_id[doc_id]["n_chars"] == len(rows_by_id[doc_id]["text"])
        for doc_id in WITH_FOOTER
    )


def test_stages_before_encoding_preserve_columns(stages):
    columns = [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "score",
        "dropped_lines",
        "row_key",
    ]
    assert all(
        list(rows[0]) == columns and rows[0]["score"] == "mine" for rows in stages[:-1]
    )


def test_final_stage_encodes_remaining_documents(stages):
    tokenizer = load_tokenizer(resolve_tokenizer_path(WORD_TOKENIZER))
    expected = sorted(tokenizer.encode(row["text"] or "").ids for row in stages[-2])
    assert sorted(unpacked(row["ids"]) for row in stages[-1]) == expected


def test_empty_input_produces_empty_output(spark, sample_dir, tmp_path):
    empty_docs = pq.read_table(f"{sample_dir}/documents.parquet")[:0]
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(tmp_path, sample_dir, empty_docs)
        ).count()
        == 0
    )
