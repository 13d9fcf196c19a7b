"""Helpers for building small test corpora. All texts, including corrupted ones, are synthetic."""

import hashlib
import random
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlytics.llm.frames import BROADCAST_ROWS_CONFIG_KEY
from flowlytics.operators.skew import HOT_KEY_SETTING

# Force small inputs through the code paths used for a large corpus.
LARGE_SCALE_CONFIG = {
    BROADCAST_ROWS_CONFIG_KEY: "0",
    HOT_KEY_SETTING: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "It's 12:30, isn't it?  \n\n  Two  spaces\xa0and more 　 ones. ",
    "ΟΔΟΣ İstanbul ǅ ﬁ é ́ Straße señor, Привет мир",
    "日本語 の 文章。 हिन्दी पाठ 👩‍👩‍👧 😀😀😀",
    "<|endoftext|> a<|endoftext|>b  <|startoftext|> <|ENDOFTEXT|> <|endof",
    "\0\x1c\x85\x7f \\ </w> Ġ",
    "a" * 3001 + " " + "-" * 2000 + " " * 500 + "ab" * 700,
]

# Fragments that exercise the tokenizer's word boundary handling.
_TEXT_FRAGMENTS = [
    *" \n\t.,!'sa1é日😀\xa0\x85\u2003\u3000\u0301Σ",
    " ",
    " the",
    "'ll",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=30).map(
    "".join
) | st.text(max_size=30)


def unpacked(ids: bytes) -> list[int]:
    """Unpack binary token IDs into a list."""
    return np.frombuffer(ids, "<u4").tolist()


def sha256(value: str | np.ndarray) -> str:
    """Return the SHA-256 hex digest of a UTF-8 encoded string or an array's raw bytes."""
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def words(count: int, seed: int) -> list[str]:
    """Generate random alphabetic words. Duplicates are possible but rare."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bdfglmnprstaeiou", k=rng.randint(4, 19)))
        for _ in range(count)
    ]


def prose(count: int, seed: int) -> str:
    """Generate a line of space-separated random words."""
    return " ".join(words(count, seed))


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a multi-partition ``(doc_id, text)`` DataFrame. IDs default to a sequence from 0."""
    texts = list(texts)
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns, plus one whose name needs quoting, all set to 'mine'."""
    return df.withColumns(dict.fromkeys((*column_names, "a.b"), F.lit("mine")))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
