"""Approximate aggregations using sketches: fixed-size summaries built per task, then merged."""

from math import ceil, isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlytics.functions.dates import MICROS_PER_SECOND, local_month
from flowlytics.functions.messages import is_incoming
from flowlytics.functions.text import is_non_empty, lower_ascii, strip
from flowlytics.operators.steps import get_node_transitions
from flowlytics.operators.versions import distinct_messages, latest_runs
from flowlytics.session import shuffle_partitions
from flowlytics.sinks.files import replace_parquet
from flowlytics.sources.tables import read_table
from flowlytics.storage import materialize, output_folder

# 2**15 HyperLogLog registers take at most 32 KB and give a standard error of 0.6%.
HLL_PRECISION = 15

# A theta sketch is exact up to 2**17 contacts. Above that, it uses 1 MB with 0.3% standard error.
THETA_PRECISION = 17

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def active_contact_sketches(run_versions: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of responding contacts per flow and local month."""
    month = local_month("created_on").alias("local_month")
    runs = latest_runs(run_versions, "flow_uuid", "contact_uuid", "responded", month)
    return (
        runs.where("responded")
        .dropna(subset=["flow_uuid", "contact_uuid"])
        .groupBy("flow_uuid", "local_month")
        .agg(
            F.hll_sketch_agg(F.xxhash64("contact_uuid"), HLL_PRECISION).alias("sketch")
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``contacts`` per flow and month, per flow, per month and overall.

    A null grouping key marks a subtotal or the grand total.
    """
    contact_count = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("contacts")
    keys = ["flow_uuid", "local_month"]
    grouped_counts = sketches.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(
        contact_count
    )
    return grouped_counts.unionByName(
        sketches.agg(contact_count), allowMissingColumns=True
    )


def approx_active_contacts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct responding contacts, per flow and month and in total.

    Overwrites ``active_contact_sketches.parquet``. Its sketches can be merged for any other set of
    flows and months without rescanning the runs.
    """
    sketches = active_contact_sketches(read_table(spark, data_dir, "flow_runs"))
    path = f"{output_folder(spark, out_dir)}/active_contact_sketches.parquet"
    return roll_up_sketches(replace_parquet(sketches, path))


def dwell_time_quantiles(run_versions: DataFrame) -> DataFrame:
    """Count timed visits and estimate p50, p90 and p99 dwell time in seconds per flow and node."""
    transitions = get_node_transitions(latest_runs(run_versions, "flow_uuid", "path"))
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "micros", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        transitions.dropna(subset=["from_node", "micros"])
        .groupBy("flow_uuid", F.col("from_node").alias("node"))
        .agg(
            F.count("*").alias("stays"),
            *(
                (estimates[i] / MICROS_PER_SECOND).alias(name)
                for i, name in enumerate(quantiles)
            ),
        )
    )


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of the time contacts spend at each node."""
    return dwell_time_quantiles(read_table(spark, data_dir, "flow_runs"))


def frequent_replies(
    messages: DataFrame, share: float, num_buckets: int = 16
) -> DataFrame:
    """Return the heavy hitters among normalised incoming texts.

    Includes every text with a relative frequency of at least ``share``, and none below
    ``0.8 * share``.

    Texts are hashed into ``num_buckets`` buckets with one frequent-items sketch each, so the long
    tail is pruned before the shuffle and no single task merges all sketches. A sketch that tracks
    k texts has an error of at most 3.5 / k of its row count, which is kept below ``share / 10``.
    """
    incoming = distinct_messages(messages.where(is_incoming()), "text")
    replies = incoming.select(lower_ascii(strip("text")).alias("reply")).where(
        is_non_empty("reply")
    )
    max_reported = F.lit(ceil(1.25 / share))
    max_tracked = F.lit(ceil(40 / share))
    top_k = F.call_function("approx_top_k", F.col("reply"), max_reported, max_tracked)
    by_bucket = replies.groupBy(F.pmod(F.hash("reply"), F.lit(num_buckets)))
    summaries = materialize(
        by_bucket.agg(top_k.alias("top"), F.count("*").alias("replies"))
    )
    total_replies = summaries.select(F.sum("replies")).scalar()
    candidates = summaries.select(F.inline("top")).toDF("reply", "occurrences")
    return candidates.where(F.col("occurrences") >= 0.9 * share * total_replies)


def approx_frequent_replies(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Find the most frequent incoming texts, so that flows can be updated to handle them."""
    return frequent_replies(read_table(spark, data_dir, "messages"), share)


def audience_overlaps(
    run_versions: DataFrame, num_blocks: int | None = None
) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of flows.

    Runs are first aggregated to one sketch per flow, so the self-join's cost is independent of the
    number of runs or contacts. Flows are hashed into ``num_blocks`` blocks and each block pair is a
    join key, which distributes the work across the cluster and replicates each sketch only about
    ``num_blocks`` times. The default gives roughly one block pair per shuffle partition.
    """
    num_blocks = num_blocks or isqrt(2 * shuffle_partitions(run_versions.sparkSession))
    runs = latest_runs(run_versions, "flow_uuid", "contact_uuid").dropna()
    sketch = F.theta_sketch_agg(F.xxhash64("contact_uuid"), THETA_PRECISION)
    audiences = materialize(runs.groupBy("flow_uuid").agg(sketch.alias("sketch")))

    block_id = F.pmod(F.hash("flow_uuid"), F.lit(num_blocks))
    left = audiences.select(
        "*",
        block_id.alias("low"),
        F.explode(F.sequence(block_id, F.lit(num_blocks - 1))).alias("high"),
    )
    right = audiences.select(
        F.col("flow_uuid").alias("other_uuid"),
        F.col("sketch").alias("other_sketch"),
        F.explode(F.sequence(F.lit(0), block_id)).alias("low"),
        block_id.alias("high"),
    )
    is_canonical_pair = (F.col("low") < F.col("high")) | (
        F.col("flow_uuid") < F.col("other_uuid")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch", "other_sketch", THETA_PRECISION)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch", "other_sketch")
    )
    # Force a sort-merge join: the planner underestimates the size of binary columns and would
    # broadcast the sketches.
    return (
        left.join(right.hint("merge"), ["low", "high"])
        .where(is_canonical_pair)
        .select(
            F.least("flow_uuid", "other_uuid").alias("flow_a"),
            F.greatest("flow_uuid", "other_uuid").alias("flow_b"),
            union_size.alias("either_flow"),
            intersection_size.alias("both_flows"),
        )
        .withColumn("both_flows", F.least("both_flows", "either_flow"))
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap of each pair of flows, to detect over-surveying."""
    return audience_overlaps(read_table(spark, data_dir, "flow_runs"))
