"""Join helpers for skewed data, where one key accounts for a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and
never splits the right side of a left join. It therefore misses the common case of a table joined
to its own per-key aggregate. These helpers handle such cases.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlytics.session import shuffle_partitions
from flowlytics.storage import estimated_bytes, materialize

# Keys whose row count exceeds this threshold are split across multiple tasks.
HOT_KEY_SETTING = "spark.flowlytics.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 250_000

# Any key outside the top 1,000 has under 0.1% of the rows and is joined without salting.
_MAX_HOT_KEYS = 1000


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def is_small(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[Column, int] | None:
    """Return a hot key predicate and the largest key's row count, or None if no key is hot.

    Counts keys eagerly, unless ``df`` is small enough to broadcast, in which case it returns None.
    """
    if is_small(df):
        return None
    key_hash = F.xxhash64(*keys)
    hot_keys = (
        df.groupBy(key_hash.alias("key_hash"))
        .count()
        .where(F.col("count") > get_hot_key_threshold(df.sparkSession))
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return (
        (key_hash.isin([row["key_hash"] for row in hot_keys]), hot_keys[0]["count"])
        if hot_keys
        else None
    )


def filter_to_keys(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Prefilter a large table to the keys in ``lookup``. Small tables are returned unchanged.

    The filtered rows are materialized so that a later count and join scan the source only once.
    """
    if is_small(df):
        return df
    return materialize(join_lookup(df, lookup.select(key).distinct(), [key], "semi"))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left or semi join in which null keys match each other."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a table with few rows per key, such as flows or clinics, without assuming its size.

    Spark broadcasts it if it is under ``spark.sql.autoBroadcastJoinThreshold``. Otherwise, the
    rebalance hint gives the join a plain shuffle on both sides, so Spark can split skewed partitions.
    """
    return df.join(lookup.hint("rebalance"), list(keys), how)


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    split_left_by: str | None = None,
    split_right_by: str | None = None,
) -> DataFrame:
    """Perform an inner or left equi-join, salting hot keys to spread them across tasks.

    For each side that may be skewed, pass a column that distinguishes rows with the same key. That
    side's keys are counted eagerly. Its hot key rows are then hashed into salt buckets by that
    column, and matching rows on the other side are replicated per bucket. Other keys join as usual.
    """
    salt_cols = []
    right = right.dropna(subset=list(keys))
    if split_left_by and (
        salted := _salt_hot_keys(left, right, keys, split_left_by, "_left_salt")
    ):
        left, right = salted
        salt_cols.append("_left_salt")
    if split_right_by and (
        salted := _salt_hot_keys(right, left, keys, split_right_by, "_right_salt")
    ):
        right, left = salted
        joined = left.join(right, [*keys, *salt_cols, "_right_salt"], how)
        # A hot key always has matches, so a replica with none in its bucket is a salting artifact.
        is_valid = (F.col("_right_salt") == 0) | F.col(split_right_by).isNotNull()
        return joined.where(is_valid).drop(*salt_cols, "_right_salt")
    return left.join(right, [*keys, *salt_cols], how).drop(*salt_cols)


def _salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    split_by: str,
    salt_col: str,
) -> tuple[DataFrame, DataFrame] | None:
    """Return both sides with ``salt_col`` added (0 for non-hot keys), or None if no key is hot."""
    hot_key_info = find_hot_keys(skewed_df, keys)
    if not hot_key_info:
        return None
    is_hot, max_key_rows = hot_key_info
    required_buckets = ceil(
        max_key_rows / get_hot_key_threshold(skewed_df.sparkSession)
    )
    num_buckets = F.lit(
        min(required_buckets, 2 * shuffle_partitions(skewed_df.sparkSession))
    )
    row_salt = F.when(is_hot, F.pmod(F.hash(split_by), num_buckets) + 1).otherwise(0)
    all_salts = F.when(is_hot, F.sequence(F.lit(1), num_buckets)).otherwise(
        F.array(F.lit(0))
    )
    return skewed_df.withColumn(salt_col, row_salt), other_df.withColumn(
        salt_col, F.explode(all_salts)
    )
