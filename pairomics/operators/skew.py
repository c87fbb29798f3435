"""Data skew handling: spreading a very large study, upload, gene or network across tasks."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairomics.functions.expressions import quoted, aggregate_by
from pairomics.settings import Keys
from pairomics.workspace import materialize

TASK_ROWS_SETTING = "spark.pairomics.maxGroupRowsPerTask"
DEFAULT_TASK_ROWS = 250_000


def get_max_rows_per_task(df: DataFrame) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(df.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def repartition_by_row_count(df: DataFrame, num_rows: int, by: Keys) -> DataFrame:
    """Repartition about ``num_rows`` rows in small groups to fit the per-task row limit.

    Spark sizes tasks by compressed bytes, a poor estimate of the memory needed to sort repetitive
    rows. If the rows fit in one task per core, partitioning is left to Spark.
    """
    num_partitions = math.ceil(num_rows / get_max_rows_per_task(df))
    if num_partitions <= df.sparkSession.sparkContext.defaultParallelism:
        return df
    return df.repartition(num_partitions, *by)


def split_by_size(
    df: DataFrame, by: Keys, limit: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into the rows of groups that fit in one task and the rows of oversized groups.

    The second element is ``None`` if no group exceeds ``limit`` rows. ``df`` is evaluated several
    times, so materialize it first if it is expensive to compute.
    """
    group_sizes = aggregate_by(df, by, _rows="count(*)")
    oversized = group_sizes.filter(f"_rows > {limit or get_max_rows_per_task(df)}")
    if oversized.isEmpty():
        return df, None
    if not by:
        return df.limit(0), df
    oversized = materialize(oversized)
    return skew_join(df, oversized, by, "left_anti"), skew_join(
        df, oversized, by, "left_semi"
    )


def skew_join(
    df: DataFrame, lookup: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join ``lookup`` to ``df`` so that adaptive query execution (AQE) can split hot keys.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. With plain equality, a lookup just aggregated on the
    join key breaks the first condition, and a later grouping on that key breaks the second. A
    null-safe join shuffles on derived expressions and satisfies both. Null keys match each other.
    """
    key_aliases = {key: f"_lookup{i}" for i, key in enumerate(on)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), F.expr(condition), how).drop(
        *key_aliases.values()
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, on: Keys, by: str, salts: int
) -> DataFrame:
    """Inner join ``lookup`` to ``df``, salting each key into ``salts`` buckets by hashing ``by``.

    Intended for plans without AQE. ``lookup`` is replicated ``salts`` times.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(by), F.lit(salts)))
    replicated = lookup.selectExpr("*", f"explode(sequence(0, {salts - 1})) AS _salt")
    # Force a sort-merge join, because Spark's broadcast size estimate ignores the replication.
    return salted.join(replicated.hint("merge"), [*on, "_salt"]).drop("_salt")
