"""Read and write a tokenized corpus as Huffman-coded files sorted by document id.

A corpus folder holds two tables. They are stored as Parquet, so that Spark commits them safely on
any file system and a reader can skip to a document or a token position.

``documents``
    ``doc_id``; ``start``, the number of tokens in all earlier documents; ``n_tokens``; ``bits``,
    the encoded token ids; and ``checkpoints``, the offset in ``bits`` of every block of 256 ids.
    Rows are sorted by ``doc_id``, both within each file and across files in file name order.
``code``
    ``id`` and ``length``, which define the canonical Huffman code. It is written last, so a folder
    without it is incomplete and can't be read.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlytics.llm.arrays import (
    as_bytes,
    as_lists,
    lengths_to_offsets,
    pack,
    concat_ranges,
    iter_slices,
    unpack,
)
from flowlytics.llm.huffman import (
    IDS_PER_BLOCK,
    HuffmanCode,
    HuffmanDecoder,
    HuffmanEncoder,
    code_lengths,
)
from flowlytics.llm.tokens import (
    ID_TYPE,
    CachedWordEncoder,
    broadcast_encoder,
    byte_level_encoder,
    load_tokenizer,
)
from flowlytics.session import shuffle_partitions
from flowlytics.storage import scratch_table

_ENCODED_SCHEMA = "doc_id long, n_tokens long, checkpoints array<long>, bits binary"
_CODE_LENGTHS_SCHEMA = "id long, length long"

# Tokenization emits one row per document, plus rows with null ``ids`` that hold per-token counts.
_TOKENIZED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "ids": pa.binary(), "id": pa.int64(), "n_tokens": pa.int64()}
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    max_bits: int = 18,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the corpus to a new ``folder``.

    The Huffman code is built from corpus-wide token counts; only one row per token id is collected
    to the driver. A null text is treated as empty and yields just ``end_id``. Every row is written:
    a null ``doc_id`` sorts first, and rows with the same ``doc_id`` are ordered by ``bits``. Empty
    input produces an empty corpus.
    """
    vocabulary_size = load_tokenizer(tokenizer_path).get_vocab_size()
    id_dtype = np.min_scalar_type(max(vocabulary_size - 1, end_id)).newbyteorder("<")
    encoder_broadcast = broadcast_encoder(
        docs.sparkSession, byte_level_encoder(tokenizer_path)
    )
    texts = docs.select(F.col("doc_id").cast("long"), as_bytes("text").alias("text"))
    token_rows = texts.mapInArrow(
        lambda batches: _tokenize(batches, encoder_broadcast.value, end_id, id_dtype),
        "doc_id long, ids binary, id long, n_tokens long",
    )
    with scratch_table(token_rows) as tokenized:
        totals = (
            tokenized.dropna(subset="id")
            .groupBy("id")
            .agg(F.sum("n_tokens").alias("count"))
        )
        counts = totals.toArrow().sort_by("id")
        ids = counts["id"].to_numpy()
        lengths = code_lengths(counts["count"].to_numpy(), max_bits)
        encoded = _encode_and_sort(
            tokenized.where("id IS NULL"), HuffmanCode(ids, lengths), id_dtype
        )
        encoded.write.parquet(f"{folder}/documents", compression="none")
    code = docs.sparkSession.createDataFrame(
        pa.table({"id": ids, "length": lengths}), _CODE_LENGTHS_SCHEMA
    )
    code.coalesce(1).write.parquet(f"{folder}/code")


def read_token_files(
    spark: SparkSession, folder: str, where: str = "true"
) -> DataFrame:
    """Read a corpus as ``(doc_id, start, n_tokens, ids)``, with ids as little-endian uint32.

    ``where`` may filter on ``doc_id`` or ``start``; only matching documents are read and decoded.
    """
    code_table = (
        spark.read.schema(_CODE_LENGTHS_SCHEMA).parquet(f"{folder}/code").toArrow()
    )
    code = HuffmanCode(code_table["id"].to_numpy(), code_table["length"].to_numpy())
    documents = spark.read.schema(f"{_ENCODED_SCHEMA}, start long").parquet(
        f"{folder}/documents"
    )
    return documents.where(where).mapInArrow(
        lambda batches: _decode(batches, code),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _tokenize(
    batches: Iterator[pa.RecordBatch],
    encode: CachedWordEncoder,
    end_id: int,
    id_dtype: np.dtype,
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            ids, offsets = unpack(encode(batch["text"][rows]), ID_TYPE)
            ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            previous_counts = counts
            counts = np.bincount(ids, minlength=len(counts))
            counts[: len(previous_counts)] += previous_counts
            doc_ids = batch["doc_id"][rows]
            columns = [
                doc_ids,
                pack(ids, offsets),
                pa.nulls(len(doc_ids)),
                np.diff(offsets),
            ]
            yield pa.record_batch(columns, _TOKENIZED_SCHEMA)
    seen_ids = np.flatnonzero(counts)
    nulls = pa.nulls(len(seen_ids))
    yield pa.record_batch([nulls, nulls, seen_ids, counts[seen_ids]], _TOKENIZED_SCHEMA)


def _encode_and_sort(
    tokenized: DataFrame, code: HuffmanCode, id_dtype: np.dtype
) -> DataFrame:
    """Huffman-encode the documents, range-partition and sort them by ``doc_id``, and add ``start``.

    Encoding happens before the shuffle to minimize shuffled bytes. Partition boundaries are
    precomputed from the document ids alone, so they stay the same across task retries.
    """
    num_partitions = shuffle_partitions(tokenized.sparkSession)
    fractions = [i / num_partitions for i in range(num_partitions)]
    quantiles = F.percentile_approx(
        "doc_id", fractions, accuracy=10 * num_partitions + 1000
    )
    boundaries = np.array(tokenized.select(quantiles).first()[0] or [0], np.int64)[1:]

    def assign_partitions(doc_ids: pa.Array) -> pa.Array:
        filled_ids = doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy()
        return pa.array(np.searchsorted(boundaries, filled_ids), pa.int32())

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = HuffmanEncoder(code)
        for batch in batches:
            for rows in iter_slices(batch["ids"]):
                bits, checkpoints = encode(*unpack(batch["ids"][rows], id_dtype))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "n_tokens": batch["n_tokens"][rows],
                        "checkpoints": as_lists(*checkpoints),
                        "bits": pack(*bits),
                        "part": assign_partitions(batch["doc_id"][rows]),
                    }
                )

    partition_totals = tokenized.groupBy(
        F.arrow_udf(assign_partitions, "int")("doc_id")
    ).sum("n_tokens")
    token_counts = dict(partition_totals.collect())
    starts = lengths_to_offsets(
        [token_counts.get(i, 0) for i in range(num_partitions)]
    ).tolist()
    running_window = Window.partitionBy("part").orderBy("doc_id", "bits")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partition_start = F.get(F.lit(starts).cast("array<long>"), "part")
    return (
        tokenized.select("doc_id", "n_tokens", "ids")
        .mapInArrow(encode_batches, f"{_ENCODED_SCHEMA}, part int")
        .repartitionById(num_partitions, F.col("part"))
        .withColumn(
            "start",
            partition_start
            + F.sum("n_tokens").over(running_window)
            - F.col("n_tokens"),
        )
        .drop("part")
    )


def _decode(
    batches: Iterator[pa.RecordBatch], code: HuffmanCode
) -> Iterator[pa.RecordBatch]:
    decode = HuffmanDecoder(code)
    for batch in batches:
        for rows in iter_slices(batch["bits"]):
            data, byte_offsets = unpack(batch["bits"][rows])
            counts = batch["n_tokens"][rows].to_numpy()
            checkpoints = batch["checkpoints"][rows]
            block_counts = checkpoints.value_lengths().to_numpy()
            bit_offsets = (
                np.repeat(8 * byte_offsets[:-1], block_counts)
                + checkpoints.flatten().to_numpy()
            )
            remaining = np.repeat(counts, block_counts) - IDS_PER_BLOCK * concat_ranges(
                0, block_counts
            )
            ids = decode(
                data, bit_offsets, np.minimum(remaining, IDS_PER_BLOCK)
            ).astype(ID_TYPE)
            metadata = batch[rows].select(["doc_id", "start", "n_tokens"])
            yield metadata.append_column("ids", pack(ids, lengths_to_offsets(counts)))
