"""Jobs that take ``(spark, data_dir)`` and run the corpus operators on that directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlytics.llm.arrays import as_bytes
from flowlytics.llm.bpe import round_trip
from flowlytics.llm.chat_trees import build_prefix_trees, read_conversations
from flowlytics.llm.decontamination import flag_contaminated
from flowlytics.llm.jaccard_join import SimilarityConfig, cluster_near_duplicates
from flowlytics.llm.language import identify_languages, learn_profiles
from flowlytics.llm.line_templates import drop_recurring_lines
from flowlytics.llm.packing import pack_documents
from flowlytics.llm.periodic_runs import find_runs
from flowlytics.llm.quality import ByteNetwork, score_quality, train_network
from flowlytics.llm.sharding import assign_shards, uniform_layout, shard_for_key
from flowlytics.llm.source_divergence import source_divergences
from flowlytics.llm.token_files import read_token_files, write_token_files
from flowlytics.llm.tokens import resolve_tokenizer_path
from flowlytics.llm.top_k import quantize, top_inner_products
from flowlytics.sources.tables import ensure_parallelism
from flowlytics.storage import output_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# DuckDB reference query for ``nearest_vectors``. Scores every pair by brute force.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, row_number() OVER best::INT AS rank, vec_id, score
FROM scores
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5
"""

# DuckDB reference query for ``source_audit``. Builds a row per source and vocabulary term.
SOURCE_AUDIT_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), said AS (
    SELECT doc, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), counts AS (
    SELECT lang, source, term, count(doc)::HUGEINT AS n
    FROM (SELECT DISTINCT lang, source FROM docs)
    JOIN (SELECT lang, term FROM said GROUP BY ALL HAVING count(DISTINCT doc) >= 10) USING (lang)
    LEFT JOIN said USING (lang, source, term)
    GROUP BY ALL
), own AS (
    SELECT *, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p
    FROM counts
), usual AS (
    SELECT lang, term,
           1 + 1000000000 * (sum(n) + 2) // sum(sum(n) + 2) OVER (PARTITION BY lang) AS q
    FROM counts GROUP BY lang, term
), findings AS (
    SELECT lang, source, 'pair' AS part, item,
           coalesce(sum((p - q) * (p - q) // (p + q)), 0) AS value
    FROM (SELECT DISTINCT lang, source FROM docs)
    JOIN (SELECT DISTINCT lang, source AS item FROM docs) USING (lang)
    LEFT JOIN own USING (lang, source)
    LEFT JOIN (SELECT lang, source AS item, term, p AS q FROM own) USING (lang, item, term)
    WHERE source <> item GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM own JOIN usual USING (lang, term) WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value, row_number() OVER best::INT AS rank
FROM findings
WINDOW best AS (PARTITION BY lang, source, part ORDER BY value DESC, item)
QUALIFY part = 'pair' OR rank <= 10
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a row is in the 25% holdout split. Rows with a null id are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def train_quality_network(docs: DataFrame, data_dir: str) -> ByteNetwork:
    """Train a network on the quality labels of the training split."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels").where(
        ~is_held_out()
    )
    return train_network(docs, labels.select("doc_id", F.col("quality").alias("label")))


def shard_documents(
    spark: SparkSession, data_dir: str, num_shards: int = 24
) -> DataFrame:
    """Assign each document a shard and slot, and compute its shard if one more shard is added."""
    sharded = assign_shards(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id",
            (F.length(as_bytes("text")).cast("long") + 8).alias("size"),
            F.crc32(as_bytes("text")).alias("text_crc32"),
            F.lit("key").alias("law"),
        ),
        uniform_layout(num_shards),
        tie_breaks=["text_crc32"],
    )
    return sharded.withColumn(
        "grown_shard", shard_for_key(F.col("doc_id"), uniform_layout(num_shards + 1))
    )


def conversation_digests(
    turns: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip conversations through prefix trees and return their lengths and digests."""
    tokenizer = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    trees = build_prefix_trees(turns, tokenizer)
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    return read_conversations(trees, tokenizer).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a byte-level model."""
    docs = _read_texts(spark, data_dir)
    scored = score_quality(
        ensure_parallelism(docs), train_quality_network(docs, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates with at least 90% Jaccard similarity on three-word shingles."""
    docs = ensure_parallelism(_read_texts(spark, data_dir))
    return cluster_near_duplicates(docs, SimilarityConfig(shingle_words=3, percent=90))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles learned from the training split."""
    docs = ensure_parallelism(read_corpus_table(spark, data_dir, "documents"))
    predictions = identify_languages(docs, learn_profiles(docs.where(~is_held_out())))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as Huffman-coded token files, read them back and return an index."""
    tokens_dir = f"{output_folder(spark, out_dir)}/tokens"
    tokenizer = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    write_token_files(
        ensure_parallelism(_read_texts(spark, data_dir)), tokens_dir, tokenizer
    )
    stored = read_token_files(spark, tokens_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, identified by templates that recur across documents."""
    cleaned = drop_recurring_lines(
        _read_texts(spark, data_dir), report_as="dropped_lines"
    )
    return cleaned.withColumn("n_dropped", F.size("dropped_lines"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five matches by inner product for each vector whose id is divisible by 50."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def byte_pair_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    tokenizer = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return round_trip(
        ensure_parallelism(_read_texts(spark, data_dir)), tokenizer
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(_read_texts(spark, data_dir), benchmark).drop("text")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into sequences of up to 2,048 tokens and return one row per piece."""
    tokenizer = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    sequences = pack_documents(
        ensure_parallelism(_read_texts(spark, data_dir)), tokenizer
    )

    def with_checksum(piece: Column) -> Column:
        ids = F.substring("ids", 4 * piece["offset"] + 1, 4 * piece["length"])
        return piece.withField("ids_crc32", F.crc32(ids))

    return sequences.select(
        "sequence_id", F.inline(F.transform("pieces", with_checksum))
    ).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each source, rank the other sources by divergence and list its most distinctive terms."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "lang", "source", "text"
    )
    return source_divergences(ensure_parallelism(docs))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's longest periodic run, plus digests of its runs and collapsed text."""
    runs = F.col("runs")
    longest = F.get(
        runs, F.array_position(runs["length"], F.array_max(runs["length"])) - 1
    )
    lines = F.transform(
        runs,
        lambda run: F.format_string(
            "%s,%s,%s\n", run["start"], run["length"], run["period"]
        ),
    )
    return (
        find_runs(docs.select("doc_id", "text"))
        .withColumn("longest", longest)
        .select(
            "doc_id",
            F.size(runs).cast("long").alias("n_runs"),
            "longest.*",
            F.expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
