"""Deduplicate a stream by key, regardless of how often or how late duplicates arrive."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from pairomics.settings import Keys


def deduplicate_stream(df: DataFrame, key_cols: Keys) -> DataFrame:
    """Keep the first row per key, assuming that rows with the same key are identical.

    Spark's streaming deduplication shuffles every row by key. Exact duplicates are dropped map-side
    first, so that a heavily duplicated row cannot overload a single task.
    """
    return df.mapInArrow(_deduplicate_batches, df.schema).dropDuplicates(list(key_cols))


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
        yield from groups.aggregate([]).to_batches()
