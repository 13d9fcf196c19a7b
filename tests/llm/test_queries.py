"""Integration tests for the corpus jobs on the sample tables."""

import zlib
from collections import defaultdict
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from flowlytics.llm import queries
from flowlytics.llm.jaccard_join import SimilarityConfig
from flowlytics.llm.tokens import load_tokenizer, resolve_tokenizer_path
from tests.llm.all_pairs import brute_force_clusters
from tests.llm.support import sha256
from tests.support import collect_sorted_rows


def table(data_dir: str, table_name: str) -> list[dict]:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return arrow_table.sort_by(
        [(column, "ascending") for column in arrow_table.column_names[:2]]
    ).to_pylist()


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def docs(sample_dir):
    return table(sample_dir, "documents")


def test_shard_assignment_and_rebalancing(spark, sample_dir, docs):
    assignments = collect_sorted_rows(queries.shard_documents(spark, sample_dir))
    texts = [(doc["doc_id"], doc["text"].encode()) for doc in docs]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "key") for doc_id, text in texts
    ]
    assert [row[:4] for row in assignments] == expected
    assert {row[4] for row in assignments} == set(range(24))
    assert {
        new_shard for *_, shard, _, new_shard in assignments if new_shard != shard
    } == {24}


def test_conversations_round_trip(spark, sample_dir):
    conversations = defaultdict(list)
    for turn in table(sample_dir, "conversations"):
        conversations[turn["conv_id"]].append(turn)
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{turn['role']}\n{turn['text']}\n" for turn in turns)
        assistant_text = "".join(
            turn["text"] for turn in turns if turn["role"] == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )

    turns = queries.read_corpus_table(spark, sample_dir, "conversations")
    assert (
        collect_sorted_rows(queries.conversation_digests(turns).drop("formatted_chars"))
        == expected
    )


def test_predicts_quality_for_held_out_documents(spark, sample_dir, docs):
    scored_rows = collect_sorted_rows(queries.document_quality(spark, sample_dir))
    labels = {row["doc_id"]: row["quality"] for row in table(sample_dir, "labels")}
    assert [row[:2] for row in scored_rows] == [
        (d["doc_id"], is_held_out(d["doc_id"])) for d in docs
    ]

    for label, min_recall in ((1, 0.97), (0, 0.8)):
        predictions = [
            row[3] for row in scored_rows if row[1] and labels.get(row[0]) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_predicts_languages_for_held_out_documents(spark, sample_dir, docs):
    predictions = collect_sorted_rows(queries.document_languages(spark, sample_dir))
    is_correct = [
        row[2] == doc["lang"]
        for row, doc in zip(predictions, docs, strict=True)
        if row[1]
    ]
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.98


def test_similar_documents_match_brute_force(spark, sample_dir, docs):
    expected = brute_force_clusters(
        [doc["text"] for doc in docs], SimilarityConfig(3, 90)
    )
    assert collect_sorted_rows(queries.similar_documents(spark, sample_dir)) == expected


def test_token_file_index(spark, sample_dir, docs):
    tokenizer = load_tokenizer(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    encoded = [np.array([*tokenizer.encode(doc["text"]).ids, 0], "<u4") for doc in docs]
    offsets = accumulate(map(len, encoded), initial=0)
    assert collect_sorted_rows(queries.token_file_index(spark, sample_dir)) == [
        (doc["doc_id"], offset, len(token_ids), zlib.crc32(token_ids))
        for doc, offset, token_ids in zip(docs, offsets, encoded, strict=False)
    ]


def test_removes_boilerplate_and_preserves_unique_lines(spark, sample_dir, docs):
    texts_by_line = defaultdict(set)
    for doc in docs:
        for line in doc["text"].split("\n"):
            texts_by_line[line].add(doc["text"])
    cleaned = collect_sorted_rows(
        queries.documents_without_boilerplate(spark, sample_dir), "text"
    )
    retained_lines = {line for (text,) in cleaned for line in text.split("\n")}

    assert len(cleaned) == len(docs)
    assert not any(
        line in retained_lines
        for line, texts in texts_by_line.items()
        if len(texts) >= 3
    )
    assert (
        np.mean(
            [
                line in retained_lines
                for line, texts in texts_by_line.items()
                if len(texts) == 1
            ]
        )
        > 0.99
    )


@pytest.mark.parametrize(
    ("job", "name", "sql"),
    [
        (queries.nearest_vectors, "embeddings", queries.NEAREST_VECTORS_SQL),
        (queries.source_audit, "documents", queries.SOURCE_AUDIT_SQL),
    ],
    ids=["nearest_vectors", "source_audit"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, name, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(sql).to_arrow_table()
    actual = job(spark, sample_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_byte_pair_digests(spark, sample_dir, docs):
    tokenizer = load_tokenizer(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    encoded = [tokenizer.encode(doc["text"]).ids for doc in docs]
    assert collect_sorted_rows(queries.byte_pair_digests(spark, sample_dir)) == [
        (
            doc["doc_id"],
            len(token_ids),
            sha256(np.array(token_ids, "<u4")),
            sha256(tokenizer.decode(token_ids, False)),
        )
        for doc, token_ids in zip(docs, encoded, strict=True)
    ]


def test_flags_documents_with_benchmark_contamination(spark, sample_dir, docs):
    benchmark_texts = [
        " ".join(item["text"].split()) for item in table(sample_dir, "benchmark")
    ]
    normalized_texts = {doc["doc_id"]: " ".join(doc["text"].split()) for doc in docs}
    exact_match_ids = {
        doc_id
        for doc_id, text in normalized_texts.items()
        if any(item in text for item in benchmark_texts)
    }
    rows = collect_sorted_rows(
        queries.contaminated_documents(spark, sample_dir), "doc_id", "contaminated"
    )
    flagged_ids = {doc_id for doc_id, is_contaminated in rows if is_contaminated}
    assert (
        len(rows) == len(docs)
        and exact_match_ids <= flagged_ids
        and 0 < len(flagged_ids) < 1.5 * len(exact_match_ids)
    )


def test_packed_pieces_cover_every_document_with_little_padding(
    spark, sample_dir, docs
):
    tokenizer = load_tokenizer(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    tokens_by_doc = {
        doc["doc_id"]: np.array([*tokenizer.encode(doc["text"]).ids, 1], "<u4")
        for doc in docs
    }
    pieces = collect_sorted_rows(queries.packed_pieces(spark, sample_dir))

    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, _, _ in pieces:
        assert (start, doc_tokens) == (doc_offsets[doc_id], len(tokens_by_doc[doc_id]))
        assert checksum == zlib.crc32(tokens_by_doc[doc_id][start : start + length])
        doc_offsets[doc_id] += length
    for sequence_id, offset, length in sorted(
        (*piece[5:], piece[2]) for piece in pieces
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert (
        sum(size not in (256, 512, 1024, 2048) for size in sequence_lengths.values())
        <= 1
    )
