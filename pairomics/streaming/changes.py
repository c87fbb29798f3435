"""Expose a static table as a change feed so that a stateful query can hold it in keyed state."""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from pairomics.functions.expressions import literal, aggregate_by
from pairomics.settings import Keys
from pairomics.sources.tables import escape_glob_path
from pairomics.workspace import list_folder


def change_stream(
    df: DataFrame, key_cols: Keys, path: str, recipe: str = ""
) -> DataFrame:
    """Stream each key's ``value`` history with an increasing ``version``; null marks a deletion.

    Change sets are stored under ``path``, starting with a full snapshot. Later calls scan ``df`` and
    append the differences only if its input files or the ``recipe`` used to derive it have changed.
    """
    spark = df.sparkSession
    glob_pattern = f"{escape_glob_path(path)}/*"
    change_sets = sorted(list_folder(spark, path))
    version = len(change_sets)
    fingerprint = _fingerprint(df, recipe)
    columns = [*key_cols, "value", f"{version} AS version"]
    schema = df.selectExpr(*columns).schema
    if fingerprint is None or not list_folder(
        spark, f"{path}/{version - 1:09}_{fingerprint}/_SUCCESS"
    ):
        if change_sets:
            # Include partial output from failed writes, since the stream will read it too.
            history_df = spark.read.schema(schema).parquet(glob_pattern)
            latest_df = aggregate_by(
                history_df, key_cols, known="max_by(value, version)"
            )
            df = df.join(latest_df, list(key_cols), "full").filter(
                "value IS DISTINCT FROM known"
            )
        df.selectExpr(*columns).write.parquet(f"{path}/{version:09}_{fingerprint}")
    return spark.readStream.schema(schema).parquet(glob_pattern)


def _fingerprint(df: DataFrame, recipe: str) -> str | None:
    """Hash ``recipe`` with each input file's path, size and mtime. Return None if there are no files."""
    files = df.inputFiles()
    if not files:
        return None
    paths = [escape_glob_path(unquote(file)) for file in files]
    files_df = df.sparkSession.read.format("binaryFile").load(paths)
    hash_expr = (
        f"hex(bit_xor(xxhash64({literal(recipe)}, path, length, modificationTime)))"
    )
    return files_df.selectExpr(hash_expr).first()[0]
