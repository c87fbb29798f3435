"""Ranks, running sums and top-k lists within groups of any size."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairomics.functions.expressions import add_columns, aggregate_by
from pairomics.operators.skew import skew_join, split_by_size
from pairomics.session import get_parallelism
from pairomics.settings import Keys
from pairomics.workspace import materialize

Order = Sequence[Column | str]


def rank_within(df: DataFrame, by: Keys, order: Order) -> DataFrame:
    """Add a 1-based ``rank`` within each group, using a distributed sort for oversized groups."""
    small_groups, large_groups = split_by_size(df.drop("rank"), by)
    ranked_small = rank_small_groups(small_groups, by, order)
    if large_groups is None:
        return ranked_small
    ranked_large = rank_in_slices(large_groups, by, order).drop("_slice", "_group_rows")
    return ranked_small.unionByName(ranked_large.withColumnRenamed("_rank", "rank"))


def top_k(df: DataFrame, by: Keys, order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group, with their ``rank``.

    For a small ``k``, Spark's window group limit keeps only ``k`` rows per group in each task
    before the shuffle, so group size does not matter.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return rank_within(df, by, order).filter(f"rank <= {k}")
    top_rows = df.withColumn("rank", _row_number_within(by, order)).filter(
        f"rank <= {k}"
    )
    return top_rows.withColumn("rank", F.expr("bigint(rank)"))


def rank_small_groups(df: DataFrame, by: Keys, order: Order) -> DataFrame:
    """Add ``rank`` to groups that are known to fit in one task each."""
    return df.withColumn("rank", _row_number_within(by, order).cast("bigint"))


def rank_in_slices(df: DataFrame, by: Keys, order: Order) -> DataFrame:
    """Add each row's partition id ``_slice``, group size ``_group_rows`` and ``_rank``.

    Range partitioning balances the partitions regardless of group skew. A row's rank is its
    position within its group in the partition plus the group's row count in earlier partitions.
    """
    sort_keys = [*by, *order]
    sorted_df = df.repartitionByRange(
        get_parallelism(df), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    # Range boundaries are sampled, so materialize the rows to keep them stable before counting.
    position_cols = (
        "spark_partition_id() AS _slice",
        "monotonically_increasing_id() AS _place",
    )
    partitioned = materialize(sorted_df.selectExpr("*", *position_cols))

    partition_stats = aggregate_by(
        partitioned, [*by, "_slice"], _rows="count(*)", _last="max(_place)"
    )
    group_window = Window.partitionBy(*by)
    offsets = partition_stats.select(
        *by,
        "_slice",
        (F.sum("_rows").over(group_window.orderBy("_slice")) - F.col("_last")).alias(
            "_shift"
        ),
        F.sum("_rows").over(group_window).alias("_group_rows"),
    )
    joined = skew_join(partitioned, materialize(offsets), [*by, "_slice"])
    return joined.withColumn("_rank", F.expr("_place + _shift")).drop(
        "_place", "_shift"
    )


def running_sums(df: DataFrame, order: Order, **sums: str) -> DataFrame:
    """Add the named running sums of columns over all rows. ``order`` must be a total ordering.

    Sums are computed within each range partition, then offset by the totals of earlier partitions.
    """

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = dict.fromkeys(sums, 0)
        for batch in batches:
            for name, column in sums.items():
                running_sum = acc[name] + np.cumsum(np.asarray(batch[column]))
                batch, acc[name] = (
                    batch.append_column(name, pa.array(running_sum)),
                    running_sum[-1],
                )
            yield batch

    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_df = sorted_df.withColumn("slice", F.spark_partition_id())
    # Range boundaries are sampled, so materialize the rows to keep them stable before aggregating.
    partitioned = materialize(
        sorted_df.mapInArrow(accumulate, add_columns(sorted_df, **sums).schema)
    )

    totals = aggregate_by(
        partitioned, ["slice"], **{name: f"sum({sums[name]})" for name in sums}
    )
    preceding = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [
        F.coalesce(F.sum(name).over(preceding), F.lit(0)).alias(name) for name in sums
    ]
    partition_offsets = totals.select("slice", F.struct(*offset_cols).alias("carry"))
    joined = partitioned.join(F.broadcast(partition_offsets), "slice")
    global_sums = {name: F.col(name) + F.col("carry")[name] for name in sums}
    return joined.withColumns(global_sums).drop("slice", "carry")


def _row_number_within(by: Keys, order: Order) -> Column:
    return F.row_number().over(Window.partitionBy(*by).orderBy(*order))
