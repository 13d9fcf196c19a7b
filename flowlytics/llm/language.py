"""Language identification from the rank order of a document's most frequent character n-grams.

A profile lists n-grams of one to three characters in descending order of frequency. A document is
assigned the language whose profile has the smallest out-of-place distance from its own. See Cavnar
and Trenkle, "N-gram-based text categorization" (1994).

Texts are lowercased, and each run of non-letters is collapsed to a single space.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlytics.llm.arrays import (
    as_bytes,
    map_bytes,
    lengths_to_offsets,
    run_offsets,
    iter_slices,
)
from flowlytics.llm.frames import unique_column_name

UNDETERMINED = "und"

# Each n-gram is packed into a single integer, with this many bits per code point.
_CODE_BITS = 21
_BLANK = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """Holds ``ranks[gram, language]`` for the sorted ``grams``; missing n-grams rank ``size``."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def nearest(self, trigrams: np.ndarray) -> tuple[str, float]:
        """Return the nearest language and its score, 1 - distance / maximum possible distance."""
        if not len(trigrams) or not self.languages:
            return UNDETERMINED, 0.0
        ngrams, counts = _count_ngrams(trigrams)
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        indices = np.searchsorted(self.grams, profile).clip(max=len(self.grams) - 1)
        ranks = self.ranks[indices]
        in_profile = (self.grams[indices] == profile)[:, None] & (ranks < self.size)
        rank_diffs = np.abs(ranks - np.arange(len(profile))[:, None])
        distances = np.where(in_profile, rank_diffs, self.size).sum(axis=0)
        best = distances.argmin()
        return self.languages[best], 1 - distances[best] / (len(profile) * self.size)


def learn_profiles(docs: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Build profiles of the top ``size`` n-grams per language from rows with a non-null ``lang``.

    Frequency ties are broken by length and then by code point. Counts are pre-aggregated within
    tasks, so a dominant language causes no skew, and only the profiles are collected to the driver.
    """
    labelled = docs.where(F.col("lang").isNotNull()).select(
        "lang", as_bytes("text").alias("text")
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    )
    top_ngrams = (
        labelled.mapInArrow(
            _count_ngrams_by_language, "lang string, gram long, count long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", rank)
        .where(F.col("rank") <= size)
        .toArrow()
    )
    languages, lang_indices = np.unique(
        top_ngrams["lang"].to_numpy(), return_inverse=True
    )
    ngrams, ngram_indices = np.unique(
        top_ngrams["gram"].to_numpy(), return_inverse=True
    )
    ranks = np.full((len(ngrams), len(languages)), size, np.int32)
    ranks[ngram_indices, lang_indices] = top_ngrams["rank"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, ranks, size)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, both computed solely from the full text.

    A text that is null or has no letters is ``und`` with score 0, as is any text if no language was
    learned. Ties go to the first language in sorted order. Every row is kept, and existing columns
    with these names are replaced.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        predictions = [
            profiles.nearest(trigrams) for trigrams in _extract_trigrams(texts)
        ]
        return pa.array(
            predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
        )

    pred_col = unique_column_name(docs, "best")
    return (
        docs.withColumn(
            pred_col, map_bytes("text", predict_batch, "lang string, score double")
        )
        .withColumns(
            {"lang_pred": F.col(pred_col)["lang"], "score": F.col(pred_col)["score"]}
        )
        .drop(pred_col)
    )


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in iter_slices(texts):
                ngrams, counts = _count_ngrams(
                    np.concatenate(_extract_trigrams(texts[row_slice]))
                )
                languages = pa.repeat(language, len(ngrams))
                yield pa.record_batch(
                    {"lang": languages, "gram": ngrams, "count": counts}
                )


def _extract_trigrams(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's trigrams, starting at every letter and at every space before a word."""
    padded = [
        f" {text.decode(errors='replace').lower()} " for text in texts.to_pylist()
    ]
    offsets = lengths_to_offsets([len(text) for text in padded])
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    alphabet = np.arange(codes.max() + 1, dtype="<u4")
    codes = np.where(np.char.isalpha(alphabet.view("<U1")), alphabet, _BLANK).take(
        codes
    )

    keep_mask = codes != _BLANK
    keep_mask[1:] |= codes[:-1] != _BLANK
    keep_mask[offsets[:-1]] = True
    offsets = lengths_to_offsets(np.add.reduceat(keep_mask, offsets[:-1]))
    codes = codes[keep_mask].astype(np.int64)
    trigrams = (
        codes[:-1] << 2 * _CODE_BITS
        | codes[1:] << _CODE_BITS
        | np.append(codes[2:], _BLANK)
    )
    return [
        trigrams[start : end - 1]
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]


def _count_ngrams(trigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in ascending order, and their counts.

    A single sort covers all three lengths, because each shorter n-gram is a prefix of a trigram.
    """
    ngrams = np.sort(trigrams)
    offsets = np.arange(len(trigrams) + 1)
    distinct_ngrams, counts = [], []
    for _ in range(3):
        runs = run_offsets(ngrams)
        ngrams, offsets = ngrams[runs[:-1]], offsets[runs]
        distinct_ngrams.append(ngrams)
        counts.append(offsets[1:] - offsets[:-1])
        ngrams = ngrams >> _CODE_BITS
    return np.concatenate(distinct_ngrams[::-1]), np.concatenate(counts[::-1])
