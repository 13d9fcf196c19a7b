"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Stages require only ``doc_id`` and ``text``, and
all but the last preserve the input columns. Texts are never truncated, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlytics.llm.bpe import encode_documents
from flowlytics.llm.decontamination import drop_contaminated
from flowlytics.llm.frames import unique_column_name
from flowlytics.llm.jaccard_join import drop_near_duplicates
from flowlytics.llm.line_templates import drop_recurring_lines, get_original_texts
from flowlytics.llm.quality import drop_low_quality
from flowlytics.llm.queries import (
    WORD_TOKENIZER,
    train_quality_network,
    read_corpus_table,
)
from flowlytics.llm.tokens import resolve_tokenizer_path
from flowlytics.storage import output_folder

# Spark sends Python Arrow batches of up to 64 MB, and several copies of each are held off-heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    The classifier is trained on the labelled ``documents`` in ``sf_dir``. Each row, including
    duplicates, is scored on its own text. Null text is treated as an empty string.
    """
    _set_default_batch_size(spark)
    training_docs = read_corpus_table(spark, sf_dir, "documents")
    return drop_low_quality(docs, train_quality_network(training_docs, sf_dir))


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate recurring lines across documents and update ``n_chars`` if present.

    The first document containing a line keeps it: near-duplicates have not been removed yet, so a
    widely copied page would otherwise be lost entirely. Documents left blank by this step are
    dropped. Null and empty texts pass through unchanged, and duplicate rows get the same result.
    """
    _set_default_batch_size(spark)
    dropped_col = unique_column_name(docs, "dropped_lines")
    is_changed = F.size(dropped_col) > 0
    cleaned = drop_recurring_lines(docs, keep_first=True, report_as=dropped_col)
    if "n_chars" in docs.columns:
        n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", n_chars)
    return cleaned.where(~is_changed | F.col("text").rlike(r"\S")).drop(dropped_col)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% Jaccard on five-word shingles).

    Line deduplication strips the lines a near-duplicate shares with its source, so shortened texts
    are also matched on their original text in ``documents``. For duplicate ids, the text that sorts
    last is kept. Rows with a null id or no words never match.
    """
    _set_default_batch_size(spark)
    originals = read_corpus_table(spark, sf_dir, "documents")
    return drop_near_duplicates(docs, earlier=get_original_texts(docs, originals))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids`` (little-endian 32-bit integers) and token count.

    Every row is encoded. Null text produces no token ids.
    """
    _set_default_batch_size(spark)
    return encode_documents(docs, resolve_tokenizer_path(WORD_TOKENIZER)).drop("text")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_recurring_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``. Each writes Parquet under ``out_dir`` for the next stage."""
    output_dir = output_folder(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _set_default_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size if unset. It is not restored because stages are evaluated lazily."""
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, _BATCH_BYTES))
