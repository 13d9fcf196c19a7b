"""Measure vocabulary divergence between sources within each language.

Terms are counted with Arrow kernels. Each task lowercases its texts, splits them on ASCII
non-letters, dictionary-encodes the terms and counts them with hash aggregations. The partial counts
are shuffled as compressed Arrow tables, one per vocabulary *shard*. This avoids skew: a large
source is spread over all shards, and a frequent term takes one entry per source and table.

Each shard merges its tables and filters terms by minimum document frequency. Only per-source totals
are then aggregated across shards, and each *bundle* (a group of merged shards) computes partial
divergence sums. Every term absent from both sources of a pair contributes the same amount, so only
terms that occur in a source are compared individually.

The metric is triangular discrimination, the sum of ``(p - q)**2 / (p + q)``, on smoothed relative
frequencies in parts per billion. See Topsoe, "Some inequalities for information divergence and
related measures of discrimination" (2000). All arithmetic uses integers, so results don't depend on
partitioning.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlytics.functions.text import empty_if_null
from flowlytics.llm.arrays import concat_ranges, run_offsets, iter_slices
from flowlytics.llm.words import to_newline_terminated_bytes, hash_words
from flowlytics.operators.skew import join_lookup
from flowlytics.session import shuffle_partitions
from flowlytics.storage import estimated_bytes, materialize

# Every ASCII character that is not a letter.
_SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"

_KEYS = ["lang", "source", "term"]
_MERGED_SCHEMA = "lang binary, n_terms long, sources array<binary>, totals array<long>, counts binary"
_METRICS_SCHEMA = "lang binary, source binary, part string, item binary, value long"

_INPUT_BYTES_PER_SHARD = 2**26


@dataclass(frozen=True)
class AuditConfig:
    """Settings for the source divergence audit.

    A language's vocabulary is the terms that occur in at least ``min_documents`` of its documents.
    ``smoothing`` is added to every count, and up to ``top_terms`` terms are reported per source.
    ``entries_at_once`` is the approximate number of counts a task processes per batch; it bounds
    memory use and doesn't affect results.
    """

    min_documents: int = 10
    smoothing: int = 2
    top_terms: int = 10
    entries_at_once: int = 2**19


DEFAULT_AUDIT = AuditConfig()


def source_divergences(
    docs: DataFrame, config: AuditConfig = DEFAULT_AUDIT
) -> DataFrame:
    """Compute pairwise source divergences and each source's most overrepresented terms.

    Reads the columns ``text, lang, source`` and returns ``(lang, source, part, item, value, rank)``.

    Given V vocabulary terms with N total occurrences in a source or language, a term that occurs n
    times has the share ``1 + floor(10**9 * (n + smoothing) / (N + smoothing * V))``. The divergence
    of two shares is ``floor((p - q)**2 / (p + q))``. Rows with part 'pair' sum it over the
    vocabulary, for each other source in the language. Rows with part 'term' report it for the terms
    that occur in the source and are most overrepresented relative to its language. Rows are ranked
    by descending value, then by the item's UTF-8 bytes.

    A null text, language or source is treated as ''. Every row counts as a document, including
    duplicates. Sources without terms are still compared, and every pair has the value 0 if the
    language's vocabulary is empty. Other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    texts = docs.select(
        *(empty_if_null(name).alias(name) for name in ("lang", "source", "text"))
    )
    shard_counts = materialize(_aggregate_shards(texts, config))

    def compare_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle in (row for batch in batches for row in batch.to_struct_array()):
            matrix = _SourceTermMatrix(bundle, config)
            yield from matrix.pair_sums()
            yield matrix.leading_terms()

    metrics = (
        _bundle_shards(
            shard_counts, materialize(_summarize_languages(texts, shard_counts)), config
        )
        .repartition(shuffle_partitions(docs.sparkSession), "lang", "bundle")
        .mapInArrow(compare_sources, _METRICS_SCHEMA)
        .groupBy("lang", "source", "part", "item")
        .agg(F.sum("value").alias("value"))
    )
    forward = F.struct("source", "item")
    reverse = F.expr("struct(item AS source, source AS item)")
    directions = F.when(F.col("part") == "pair", F.array(forward, reverse)).otherwise(
        F.array(forward)
    )
    rank_window = Window.partitionBy("lang", "source", "part").orderBy(
        F.desc("value"), "item"
    )
    return (
        metrics.select("lang", F.inline(directions), "part", "value")
        .select(
            "lang",
            "source",
            "part",
            "item",
            "value",
            F.row_number().over(rank_window).alias("rank"),
        )
        .where((F.col("part") == "pair") | (F.col("rank") <= config.top_terms))
        .withColumns(
            {name: F.col(name).cast("string") for name in ("lang", "source", "item")}
        )
    )


def parts_per_billion(counts: np.ndarray, totals: np.ndarray | int) -> np.ndarray:
    """Compute ``floor(10**9 * counts / totals)`` by long division.

    The result is exact for totals up to 9 * 10**15.
    """
    result, remainder = 0, counts
    for _ in range(3):
        digits, remainder = np.divmod(1000 * remainder, totals)
        result = 1000 * result + digits
    return result


def _aggregate_shards(texts: DataFrame, config: AuditConfig) -> DataFrame:
    """Aggregate term ``counts``, vocabulary size and source totals per shard and language."""
    file_bytes = estimated_bytes(texts) if texts.inputFiles() else 0
    num_shards = max(
        shuffle_partitions(texts.sparkSession),
        ceil(file_bytes / _INPUT_BYTES_PER_SHARD),
    )
    num_shards = min(num_shards, 2**20)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_counts = (
            _count_terms(batch[row_slice])
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        )
        for partial_counts in _batch_tables(slice_counts, config.entries_at_once):
            yield _partition_by_term(_sum_counts(partial_counts), num_shards)

    def merge_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tables, merged_rows, pending_rows = [], 0, 0
        for table in (
            _deserialize_table(blob) for batch in batches for blob in batch["counts"]
        ):
            tables.append(table)
            pending_rows += len(table)
            if pending_rows >= max(config.entries_at_once, merged_rows):
                tables = [_sum_counts(tables)]
                merged_rows, pending_rows = len(tables[0]), 0
        for lang_batch in _filter_terms_by_language(
            _sum_counts(tables), config.min_documents
        ):
            yield lang_batch.append_column("shard", pa.array(key))

    partials = texts.mapInArrow(count_partition, "shard long, counts binary")
    return partials.groupBy("shard").applyInArrow(
        merge_shard, f"{_MERGED_SCHEMA}, shard long"
    )


def _summarize_languages(texts: DataFrame, shard_counts: DataFrame) -> DataFrame:
    """Return each language's ``n_terms`` and its sorted ``sources`` with their totals.

    The collected list is only as long as the pair ranking already produced for each source.
    """
    zero_totals = texts.select(
        F.col("lang").cast("binary"), F.col("source").cast("binary"), F.lit(0)
    )
    sources = (
        shard_counts.select(
            "lang", F.inline(F.arrays_zip("sources", "totals")).alias("source", "total")
        )
        .union(zero_totals)
        .groupBy("lang", "source")
        .agg(F.sum("total").alias("total"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"))
    )
    vocab_sizes = shard_counts.groupBy("lang").agg(F.sum("n_terms").alias("n_terms"))
    return sources.join(vocab_sizes, "lang", "left").fillna(0, "n_terms")


def _bundle_shards(
    shard_counts: DataFrame, languages: DataFrame, config: AuditConfig
) -> DataFrame:
    """Group each language's shard ``counts`` into bundles that a task can process in one batch.

    Each bundle emits rows for every source pair, so only as many bundles are created as the memory
    limit requires. A language with an empty vocabulary gets one bundle with null counts.
    """
    num_bundles = F.ceil(
        F.col("n_terms") * F.size("sources") / config.entries_at_once
    ).alias("bundles")
    bundled = (
        join_lookup(
            shard_counts, languages.select("lang", num_bundles), ["lang"], "inner"
        )
        .groupBy("lang", F.pmod("shard", "bundles").alias("bundle"))
        .agg(F.collect_list("counts").alias("counts"))
    )
    return languages.join(bundled, "lang", "left")


def _count_terms(batch: pa.RecordBatch) -> pa.Table:
    """Count ``occurrences`` and ``documents`` per language, source and term in a batch."""
    tokens = pc.split_pattern_regex(
        pc.ascii_lower(batch["text"]).cast(pa.binary()), _SEPARATORS
    )
    raw_columns = {
        "lang": batch["lang"],
        "source": batch["source"],
        "term": tokens.flatten(),
    }
    encoded = {
        key: values.cast(pa.binary()).dictionary_encode()
        for key, values in raw_columns.items()
    }
    occurrences = pa.table(
        {"row": pc.list_parent_indices(tokens), "term": encoded["term"].indices}
    )
    doc_term_counts = occurrences.group_by(
        ["row", "term"], use_threads=False
    ).aggregate([([], "count_all")])
    encoded_counts = {
        key: encoded[key].indices.take(doc_term_counts["row"])
        for key in ("lang", "source")
    } | {
        "term": doc_term_counts["term"],
        "occurrences": doc_term_counts["count_all"],
        "documents": np.ones(len(doc_term_counts), np.int64),
    }
    counts = _sum_counts([pa.table(encoded_counts)])
    for i, key in enumerate(_KEYS):
        counts = counts.set_column(i, key, encoded[key].dictionary.take(counts[key]))
    return counts.filter(pc.not_equal(counts["term"], b""))


def _sum_counts(tables: list[pa.Table], keys: list[str] = _KEYS) -> pa.Table:
    """Sum ``occurrences`` and ``documents`` across the tables, grouped by ``keys``."""
    aggregations = [("occurrences", "sum"), ("documents", "sum")]
    summed = (
        pa.concat_tables(tables)
        .group_by(keys, use_threads=False)
        .aggregate(aggregations)
    )
    return summed.rename_columns([*keys, "occurrences", "documents"])


def _batch_tables(
    tables: Iterable[pa.Table], target_rows: int
) -> Iterator[list[pa.Table]]:
    buffer = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer)) >= target_rows:
            yield buffer
            buffer = []
    if buffer:
        yield buffer


def _partition_by_term(counts: pa.Table, num_shards: int) -> pa.RecordBatch:
    """Hash-partition ``counts`` by term and return one serialized table per non-empty shard."""
    hashes, _ = hash_words(to_newline_terminated_bytes(counts["term"])[0])
    shard_ids = (hashes % num_shards).astype(np.int64)
    order = np.argsort(shard_ids, kind="stable")
    counts, shard_ids = counts.take(order), shard_ids[order]
    offsets = run_offsets(shard_ids)
    blobs = [
        _serialize_table(counts[start:end])
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]
    return pa.record_batch(
        {"shard": shard_ids[offsets[:-1]], "counts": pa.array(blobs, pa.binary())}
    )


def _filter_terms_by_language(
    counts: pa.Table, min_documents: int
) -> Iterator[pa.RecordBatch]:
    vocabulary = _sum_counts([counts], ["lang", "term"]).filter(
        pc.field("documents") >= min_documents
    )
    vocab_counts = counts.join(
        vocabulary, ["lang", "term"], join_type="left semi", use_threads=False
    )
    vocab_counts = vocab_counts.sort_by("lang")
    offsets = run_offsets(
        vocab_counts["lang"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    for lang_counts in (
        vocab_counts[start:end]
        for start, end in zip(offsets, offsets[1:], strict=False)
    ):
        totals = _sum_counts([lang_counts], ["source"])
        yield pa.record_batch(
            {
                "lang": [lang_counts["lang"][0].as_py()],
                "n_terms": [pc.count_distinct(lang_counts["term"]).as_py()],
                "sources": [totals["source"].to_pylist()],
                "totals": [totals["occurrences"].to_pylist()],
                "counts": [
                    _serialize_table(
                        lang_counts.select(["source", "term", "occurrences"])
                    )
                ],
            }
        )


def _serialize_table(table: pa.Table) -> bytes:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(
        sink := pa.BufferOutputStream(), table.schema, options=options
    ) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(blob: pa.BinaryScalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(blob.as_buffer(), options=options).read_all()


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class _SourceTermMatrix:
    """Sparse source-term count matrix for one language and bundle, with entries sorted by term."""

    def __init__(self, bundle: pa.StructScalar, config: AuditConfig):
        self.audit, self.lang = config, bundle["lang"]
        self.sources, totals = bundle["sources"].values.flatten()
        self.totals = totals.to_numpy()
        self.n_terms = bundle["n_terms"].as_py()
        if bundle["counts"].is_valid:
            entries = pa.concat_tables(
                map(_deserialize_table, bundle["counts"].values)
            ).sort_by("term")
        else:
            empty = self.sources[:0]
            entries = pa.table(
                {"source": empty, "term": empty, "occurrences": self.totals[:0]}
            )
        terms = entries["term"].combine_chunks().dictionary_encode()
        self.terms = terms.dictionary
        self.term_of = terms.indices.to_numpy()
        self.source_of = pc.index_in(entries["source"], self.sources).to_numpy()
        self.counts = entries["occurrences"].to_numpy()
        self.shares = self._shares(self.counts, self.totals[self.source_of])
        self.unused_shares = self._shares(np.zeros_like(self.totals), self.totals)

    def pair_sums(self) -> Iterator[pa.RecordBatch]:
        """Yield this bundle's partial divergence sums for each pair of sources.

        Each pair gets two partial sums, both keyed by the source that sorts first. The first
        source's sum treats all terms as absent from both sources, then corrects for the terms it
        contains. The second source's sum corrects for the terms that only it contains.
        """
        num_sources = len(self.sources)
        block_size = max(self.audit.entries_at_once // num_sources, 1)
        for block in np.array_split(
            np.arange(num_sources), ceil(num_sources / block_size)
        ):
            baseline = _triangular_discrimination(
                self.unused_shares[block, None], self.unused_shares
            )
            sums = (
                len(self.terms) * baseline * (block[:, None] < np.arange(num_sources))
            )
            for start in range(0, len(self.terms), block_size):
                shares, is_present = self._dense_shares(
                    start, min(start + block_size, len(self.terms))
                )
                for row in np.flatnonzero(is_present[:, block].any(axis=0)):
                    source = block[row]
                    terms = np.flatnonzero(is_present[:, source])
                    corrections = (
                        _triangular_discrimination(
                            shares[terms, source, None], shares[terms]
                        )
                        - baseline[row]
                    )
                    corrections[:, :source] *= ~is_present[terms, :source]
                    sums[row] += corrections.sum(axis=0)
            rows, cols = np.nonzero(block[:, None] != np.arange(num_sources))
            first_sources = np.minimum(block[rows], cols)
            second_sources = np.maximum(block[rows], cols)
            yield self._findings(
                "pair",
                first_sources,
                self.sources.take(second_sources),
                sums[rows, cols],
            )

    def leading_terms(self) -> pa.RecordBatch:
        """Return the bundle's most overrepresented terms per source, relative to the language."""
        term_totals = np.zeros(len(self.terms), np.int64)
        np.add.at(term_totals, self.term_of, self.counts)
        source_shares = self.shares
        lang_shares = self._shares(term_totals[self.term_of], self.totals.sum())
        scores = _triangular_discrimination(source_shares, lang_shares)
        indices = np.flatnonzero(source_shares > lang_shares)

        indices = indices[
            np.lexsort(
                (self.term_of[indices], -scores[indices], self.source_of[indices])
            )
        ]
        ranks = concat_ranges(0, np.diff(run_offsets(self.source_of[indices])))
        indices = indices[ranks < self.audit.top_terms]
        terms = self.terms.take(self.term_of[indices])
        return self._findings("term", self.source_of[indices], terms, scores[indices])

    def _dense_shares(
        self, start_term: int, end_term: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a dense term-by-source share matrix and presence mask for a range of terms."""
        entry_slice = slice(*np.searchsorted(self.term_of, [start_term, end_term]))
        coords = self.term_of[entry_slice] - start_term, self.source_of[entry_slice]
        shares = np.tile(self.unused_shares, (end_term - start_term, 1))
        is_present = np.zeros(shares.shape, bool)
        shares[coords], is_present[coords] = self.shares[entry_slice], True
        return shares, is_present

    def _shares(self, counts: np.ndarray, totals: np.ndarray | int) -> np.ndarray:
        smoothing = self.audit.smoothing
        return 1 + parts_per_billion(
            counts + smoothing, np.maximum(totals + smoothing * self.n_terms, 1)
        )

    def _findings(
        self, part: str, source_indices: np.ndarray, items: pa.Array, values: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "lang": pa.repeat(self.lang, len(values)),
                "source": self.sources.take(source_indices),
                "part": pa.repeat(part, len(values)),
                "item": items,
                "value": values,
            }
        )
