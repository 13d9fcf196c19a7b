"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from flowlytics.operators.skew import join_lookup
from flowlytics.storage import materialize

# Maximum row count at which a table of narrow rows is broadcast.
BROADCAST_ROWS_CONFIG_KEY = "spark.flowlytics.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000

_MIN_ROWS_PER_TASK = 50_000


class LookupTable:
    """A table of narrow ``rows``, checkpointed and counted in a single pass.

    For rows that contain arrays, ``weight`` gives the equivalent number of narrow rows.
    """

    def __init__(
        self, rows: DataFrame, weight: Column | int = 1, frees_shuffles: bool = False
    ):
        spark = rows.sparkSession
        observation = Observation()
        observed_df = rows.observe(observation, F.sum(F.lit(weight)).alias("count"))
        materialized_df = materialize(observed_df, frees_shuffles)
        self.count = observation.get["count"] or 0
        threshold = int(
            spark.conf.get(BROADCAST_ROWS_CONFIG_KEY, str(DEFAULT_BROADCAST_ROWS))
        )
        self.fits_broadcast = self.count <= threshold
        num_partitions = max(
            self.count // _MIN_ROWS_PER_TASK, spark.sparkContext.defaultParallelism
        )
        self.rows = materialized_df.coalesce(num_partitions)

    def join_to(
        self, left: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Use a broadcast join if the table fits, otherwise a shuffle join that splits hot keys."""
        if self.fits_broadcast:
            return left.join(F.broadcast(self.rows), list(keys), how)
        return join_lookup(left, self.rows, keys, how)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def select_columns_like(rows: DataFrame, template: DataFrame) -> DataFrame:
    """Select the columns of ``template`` in order, quoting names to handle special characters."""
    return rows.select(*(f"`{name.replace('`', '``')}`" for name in template.columns))


def deduplicate_by_key(rows: DataFrame, key: str, greatest: str) -> DataFrame:
    """Keep the row with the maximum value in column ``greatest`` per ``key``, dropping null keys.

    The keys alone are counted first, so a table without duplicates is not shuffled.
    """
    non_null_df = rows.where(F.col(key).isNotNull())
    if non_null_df.select(F.count(key) == F.count_distinct(key)).first()[0]:
        return non_null_df
    struct_df = non_null_df.select(
        key, F.struct("*").alias("row"), F.struct(greatest).alias("order")
    )
    return (
        struct_df.groupBy(key)
        .agg(F.max_by("row", "order").alias("row"))
        .select("row.*")
    )
