"""Classify free-text answers into a question's categories with a learned decision list.

Each answer yields several features (the ``cue`` column), from its exact label and text down to a
catch-all. Training records the most frequent category per feature, and an answer gets the category
of its most reliable feature. Unseen labels and words fall back to the more general features.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlytics.analytics.answers import explode_answers
from flowlytics.functions.dates import timestamp_literal
from flowlytics.functions.text import fold_accents, is_non_empty, strip
from flowlytics.operators.skew import join_lookup
from flowlytics.operators.versions import first_per_key
from flowlytics.programme import TRAINING_CUTOFF
from flowlytics.sources.tables import read_table
from flowlytics.storage import materialize

# The attributes that make up each feature, and its weight. Categories differ between questions, so
# features that ignore the label get lower weights.
_FEATURE_WEIGHTS = {
    ("label", "text"): 1.0,
    ("label", "first_word"): 0.95,
    ("label", "shape"): 0.85,
    ("text",): 0.75,
    ("first_word",): 0.7,
    ("label",): 0.7,
    ("shape",): 0.3,
    (): 0.01,
}


def predict_categories(run_versions: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the category of each categorised answer in runs created at or after ``cutoff``."""
    answers = explode_answers(run_versions, "created_on")
    examples = materialize(
        answers.where(is_non_empty("value") & F.col("category").isNotNull()).select(
            "id",
            "label",
            "category",
            fold_accents(F.lower(strip("value"))).alias("text"),
            (F.col("created_on") < timestamp_literal(cutoff)).alias("is_training"),
        )
    )
    holdout = examples.where(~F.col("is_training"))
    features = _explode_features(holdout.select("label", "text").distinct())
    matched_rules = join_lookup(
        features, _learn_rules(examples.where("is_training")), ["cue", "trust"], "inner"
    )
    best_rules = first_per_key(
        matched_rules, ["label", "text"], F.desc("reliability"), "predicted"
    )
    return join_lookup(
        holdout, best_rules.select("label", "text", "predicted"), ["label", "text"]
    ).select("id", "label", "category", "predicted")


def classify_answers(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Classify free-text answers using rules learned from previously categorised answers."""
    return predict_categories(read_table(spark, data_dir, "flow_runs"), cutoff)


def _explode_features(answers: DataFrame) -> DataFrame:
    words_masked = F.regexp_replace("text", r"\p{L}+", "a")
    digits_masked = F.regexp_replace(words_masked, "[0-9]", "9")
    attributes = {
        "label": F.lower("label"),
        "text": F.col("text"),
        "first_word": F.regexp_extract("text", r"[\p{L}\p{N}/]+", 0),
        "shape": F.regexp_replace(digits_masked, "a[^9]*a", "aa"),
    }
    features = (
        F.struct(
            F.xxhash64(F.lit(index), *(attributes[name] for name in names)).alias(
                "cue"
            ),
            F.lit(weight).alias("trust"),
        )
        for index, (names, weight) in enumerate(_FEATURE_WEIGHTS.items())
    )
    return answers.select("*", F.inline(F.array(*features)))


def _learn_rules(training: DataFrame) -> DataFrame:
    """Return each feature's most frequent category and its weighted, smoothed precision."""
    feature_counts = _explode_features(
        training.groupBy("label", "text", "category").count()
    )
    category_counts = feature_counts.groupBy("cue", "trust", "category").agg(
        F.sum("count").alias("count")
    )
    return category_counts.groupBy("cue", "trust").agg(
        F.max(F.struct("count", "category"))["category"].alias("predicted"),
        (F.col("trust") * F.max("count") / (F.sum("count") + 0.25)).alias(
            "reliability"
        ),
    )
