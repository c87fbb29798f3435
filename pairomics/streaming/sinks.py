"""Streaming table sinks with exactly-once results across restarts.

Both functions process all available data, stop, and return the output table. Calling them again
with the same directory resumes from the checkpoint. State is stored in RocksDB unless the session
configures another state store provider.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from pairomics.session import configured
from pairomics.settings import Keys
from pairomics.sources.keyed_table import KeyedTable
from pairomics.sources.results import ResultFolder
from pairomics.workspace import temporary_tables

# Streams accept arbitrarily late rows, so store their state on disk rather than on the heap.
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_SETTINGS = {
    _STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def append_available(
    df: DataFrame, results: ResultFolder, table_name: str
) -> DataFrame:
    """Append a stream to a Parquet table. Spark's file sink commits each batch exactly once."""
    path = results.location(table_name)
    _run_streaming_query(
        df.writeStream.format("parquet").option("path", path), results, table_name
    )
    return results.spark.read.schema(df.schema).parquet(path)


def upsert_available(
    updates: DataFrame, results: ResultFolder, table_name: str, key_cols: Keys
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation into a table.

    Rows contain totals rather than increments, so replaying a batch after a restart is idempotent.
    """
    table = KeyedTable(
        results.spark, results.location(table_name), key_cols, updates.schema
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with temporary_tables(results.spark):
            table.upsert(batch_df)

    _run_streaming_query(
        updates.writeStream.outputMode("update").foreachBatch(upsert_batch),
        results,
        table_name,
    )
    return table.read()


def _run_streaming_query(
    writer: DataStreamWriter, results: ResultFolder, table_name: str
) -> None:
    writer = writer.option(
        "checkpointLocation", results.location(f"{table_name}_progress")
    )
    spark = results.spark
    with configured(
        spark,
        {} if spark.conf.get(_STATE_STORE_SETTING, None) else _ROCKSDB_STATE_SETTINGS,
    ):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
