"""Test byte-pair encoding against the tokenizers library."""

import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowlytics.llm import bpe
from flowlytics.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from flowlytics.llm.tokens import (
    CachedWordEncoder,
    load_tokenizer,
    resolve_tokenizer_path,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_STRATEGY,
    documents,
    prose,
    unpacked,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

TOKENIZER_FILES = [
    resolve_tokenizer_path(WORD_TOKENIZER),
    resolve_tokenizer_path(BYTE_TOKENIZER),
]
PARAMETRIZE_TOKENIZERS = pytest.mark.parametrize(
    "path", TOKENIZER_FILES, ids=["word ends", "plain bytes"]
)


@cache
def codecs(path: str):
    return (
        load_tokenizer(path),
        CachedWordEncoder(bpe.BytePairEncoder(path)),
        bpe.BytePairDecoder(path),
    )


def assert_matches_reference_tokenizer(path: str, texts: list[str]) -> None:
    reference, encode, decode = codecs(path)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = encode(pa.array([text.encode() for text in texts]))
    assert list(map(unpacked, encoded.to_pylist())) == expected
    assert decode(encoded).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@PARAMETRIZE_TOKENIZERS
@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=8))
def test_encode_and_decode_match_reference_tokenizer(path, texts):
    assert_matches_reference_tokenizer(path, texts)


@PARAMETRIZE_TOKENIZERS
@pytest.mark.parametrize("alphabet", ["a", "ao", "etaoinshr", "-=.*!", "😀😂é日"])
def test_long_word_merges_match_reference_tokenizer(path, alphabet):
    rng = random.Random(1)
    char_runs = (
        rng.choice(alphabet) * rng.choice([1, 1, 1, 1, 2, 3, 7, 150])
        for _ in range(3000)
    )
    assert_matches_reference_tokenizer(
        path, ["".join(char_runs), "".join(rng.choices(alphabet, k=50_001))]
    )


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="ranks before"):
        bpe.MergeTable(np.array([[2, 0, 3], [0, 1, 2]]), reach=3)


def test_encodes_all_rows_and_preserves_other_columns(spark):
    reference = load_tokenizer(TOKENIZER_FILES[0])
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(200_000, 1)]
    doc_ids = [None if i % 2 else 1 for i in range(len(texts))]
    docs_df = add_conflicting_columns(
        documents(spark, texts, doc_ids), "ids", "decoded", "coded"
    )
    decoded_df = bpe.decode_documents(
        bpe.encode_documents(docs_df, TOKENIZER_FILES[0]), TOKENIZER_FILES[0]
    )

    actual = collect_sorted_rows(
        decoded_df, "text", "ids", "n_tokens", "decoded", "coded"
    )
    assert len(actual) == len(texts)
    for text, packed_ids, n_tokens, decoded, passthrough_value in actual:
        expected = reference.encode(text or "").ids
        assert (unpacked(packed_ids), n_tokens, passthrough_value) == (
            expected,
            len(expected),
            "mine",
        )
        assert decoded == reference.decode(expected, skip_special_tokens=False)
    assert collect_sorted_rows(
        bpe.round_trip(docs_df, TOKENIZER_FILES[0])
    ) == collect_sorted_rows(decoded_df)


def test_decode_ignores_null_and_unknown_ids(spark):
    unknown_and_first_ids = np.array([10**6, 0], "<u4").tobytes()
    encoded_df = spark.createDataFrame(
        [(None,), (unknown_and_first_ids,)], "ids binary"
    )
    assert collect_sorted_rows(
        bpe.decode_documents(encoded_df, TOKENIZER_FILES[0]), "decoded"
    ) == [("",), ("!",)]
    assert (
        collect_sorted_rows(
            bpe.encode_documents(documents(spark, []), TOKENIZER_FILES[0])
        )
        == []
    )
