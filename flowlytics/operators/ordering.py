"""Row numbering, lag/lead and medians within groups of any size.

A window sends a whole group to one task, which fails for a group such as "all contacts" or the
test line's messages. These operators use a global sort instead, which range-partitions the rows
evenly regardless of group boundaries. Each *partition group* (one group's rows in one partition)
is processed independently, and its summary row propagates results across partition boundaries.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlytics.operators.skew import find_hot_keys, join_null_safe
from flowlytics.session import shuffle_partitions
from flowlytics.storage import materialize

Order = Sequence[Column | str]

_PARTITION_ID = "_slice"
_ROW_INDEX = "_index"

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number within each group.

    Without keys, all rows form one group and the result is sorted by ``order``.
    """
    partitioned = _range_partition_and_sort(df, keys, order)
    if keys:
        offset = (F.col("_rows_before") - F.col("_first_index")).alias("_shift")
        offsets = _summarize_partition_groups(partitioned, keys).select(
            *keys, _PARTITION_ID, offset
        )
        with_offsets = join_null_safe(partitioned, offsets, [*keys, _PARTITION_ID])
    else:
        with_offsets = partitioned.withColumn("_shift", _partition_offset(partitioned))
    row_number = F.col(_ROW_INDEX) + F.col("_shift") + 1
    return with_offsets.withColumn(output_col, row_number).drop(
        _PARTITION_ID, _ROW_INDEX, "_shift"
    )


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    earlier: Mapping[str, Column],
    later: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add lag and lead columns that ignore nulls, and ``place``, the 1-based row number per group.

    ``earlier`` (lag) and ``later`` (lead) map output column names to value expressions. Both exclude
    the current row. Only hot keys are range-partitioned; other keys use a regular window.
    """
    value_exprs = {**earlier, **(later or {})}

    def lag_or_lead(name: str) -> Column:
        return F.expr(f"{'lag' if name in earlier else 'lead'}({name}) IGNORE NULLS")

    def apply_window(unskewed: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order)
        lag_lead_cols = {name: lag_or_lead(name).over(window) for name in value_exprs}
        row_number = F.row_number().over(window).cast("long")
        return unskewed.withColumns(value_exprs).withColumns(
            {**lag_lead_cols, "place": row_number}
        )

    hot_key_info = find_hot_keys(df, keys)
    if not hot_key_info:
        return apply_window(df)
    is_hot, _ = hot_key_info
    partitioned = _range_partition_and_sort(df.where(is_hot), keys, order).withColumns(
        value_exprs
    )

    def boundary_value(name: str) -> Column:
        agg_func = F.max_by if name in earlier else F.min_by
        return agg_func(name, F.when(F.col(name).isNotNull(), F.col(_ROW_INDEX))).alias(
            name
        )

    # A group spanning partitions must start one, so both broadcasts have at most two rows per partition.
    boundary_keys = F.broadcast(partitioned.where(F.col(_ROW_INDEX) == 0).select(*keys))
    summaries = _summarize_partition_groups(
        join_null_safe(partitioned, boundary_keys, keys, "semi"),
        keys,
        *map(boundary_value, value_exprs),
    )
    group_window = Window.partitionBy(*keys).orderBy(_PARTITION_ID)
    carryover = F.struct(
        "_rows_before",
        *(lag_or_lead(name).over(group_window).alias(name) for name in value_exprs),
    )
    carryovers = F.broadcast(
        summaries.select(*keys, _PARTITION_ID, carryover.alias("_carried"))
    )

    local_window = Window.partitionBy(*keys, _PARTITION_ID).orderBy(_ROW_INDEX)
    lag_lead_cols = {
        name: F.coalesce(lag_or_lead(name).over(local_window), f"_carried.{name}")
        for name in value_exprs
    }
    row_number = F.row_number().over(local_window) + F.coalesce(
        "_carried._rows_before", F.lit(0)
    )
    # Repartition by ID to stay balanced; hashing could send several large partition groups to one task.
    repartitioned = partitioned.repartitionById(
        shuffle_partitions(df.sparkSession), F.col(_PARTITION_ID)
    )
    return (
        join_null_safe(repartitioned, carryovers, [*keys, _PARTITION_ID], "left")
        .withColumns({**lag_lead_cols, "place": row_number})
        .drop(_PARTITION_ID, _ROW_INDEX, "_carried")
        .unionByName(apply_window(df.where(~is_hot)))
    )


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, tie_break: str
) -> DataFrame:
    """Compute each group's exact ``median``, ignoring nulls, without sending a group to one task.

    ``tie_break`` orders equal values so that a very frequent value can be split across partitions.
    """
    non_null = df.select(*keys, value_col, tie_break).dropna(subset=value_col)
    partitioned = _range_partition_and_sort(non_null, keys, [value_col, tie_break])
    group_size = F.sum("_rows").over(Window.partitionBy(*keys))
    median_positions = (
        _summarize_partition_groups(partitioned, keys)
        .withColumn(
            "ranks", F.array(F.floor((group_size - 1) / 2), F.floor(group_size / 2))
        )
        .withColumn("rank", F.explode("ranks"))
        .withColumn("offset", F.col("rank") - F.col("_rows_before"))
        .where(F.col("offset").between(0, F.col("_rows") - 1))
        .select(
            _PARTITION_ID, (F.col("_first_index") + F.col("offset")).alias(_ROW_INDEX)
        )
    )
    median_rows = partitioned.join(
        median_positions, [_PARTITION_ID, _ROW_INDEX], "semi"
    )
    return median_rows.groupBy(*keys).agg(F.avg(value_col).alias("median"))


def top_and_bottom_n(
    df: DataFrame, ascending: Mapping[str, bool], count: int
) -> DataFrame:
    """Return the first and last ``count`` rows, with their ``side`` and ``position`` within it.

    ``ascending`` maps sort columns to their directions. Each side uses a top-k, not a full sort.
    """
    sort_order = [
        F.asc(name) if is_asc else F.desc(name) for name, is_asc in ascending.items()
    ]
    reverse_order = [
        F.desc(name) if is_asc else F.asc(name) for name, is_asc in ascending.items()
    ]
    head = df.orderBy(*sort_order).limit(count).withColumn("side", F.lit("first"))
    tail = df.orderBy(*reverse_order).limit(count).withColumn("side", F.lit("last"))
    position = F.row_number().over(Window.partitionBy("side").orderBy(*sort_order))
    return head.unionByName(tail).select(
        "side", position.alias("position"), *df.columns
    )


def _range_partition_and_sort(
    df: DataFrame, keys: Sequence[str], order: Order
) -> DataFrame:
    """Sort globally and add each row's partition ID and index within that partition.

    Spark picks range boundaries by sampling, so the result is checkpointed. Later reads, and
    retries after executor loss, then see the same partitions.
    """
    position_cols = {
        _PARTITION_ID: F.spark_partition_id(),
        _ROW_INDEX: F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK),
    }
    return materialize(df.orderBy(*keys, *order).withColumns(position_cols))


def _summarize_partition_groups(
    partitioned: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return each partition group's size, offsets in its partition and group, and ``agg_exprs``."""
    summaries = partitioned.groupBy(*keys, _PARTITION_ID).agg(
        F.count("*").alias("_rows"), F.min(_ROW_INDEX).alias("_first_index"), *agg_exprs
    )
    running_count = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy(_PARTITION_ID)
    )
    return summaries.withColumn("_rows_before", running_count - F.col("_rows"))


def _partition_offset(partitioned: DataFrame) -> Column:
    """Return the number of rows in preceding partitions. Collects one count per partition."""
    row_counts = dict(partitioned.groupBy(_PARTITION_ID).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    return F.get(F.lit(list(offsets)).cast("array<long>"), F.col(_PARTITION_ID))
