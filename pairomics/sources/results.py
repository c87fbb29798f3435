"""Read and write result tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairomics.functions.expressions import quoted
from pairomics.session import run_concurrently
from pairomics.settings import InvalidInput
from pairomics.workspace import list_folder, new_scratch_path

_log = logging.getLogger(__name__)

# RFC 4180: quotes are escaped by doubling, and whitespace is part of a field.
_CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Limit file size because multiline CSV is not splittable: each file is read by a single task.
_ROWS_PER_FILE = 2_000_000

_SPARK_OUTPUT_PREFIXES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    "__magic",
)


class ResultFolder:
    """An output directory with one subdirectory per result table. Writing a table overwrites it.

    ``path`` defaults to a new directory under the session's shared checkpoint directory.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = (
            str(path).rstrip("/") if path else new_scratch_path(spark, "results")
        )

    def location(self, name: str) -> str:
        return f"{self.path}/{name}"

    def holds(self, name: str) -> bool:
        return bool(list_folder(self.spark, self.location(name)))

    def write_csv(self, **tables: DataFrame) -> None:
        """Write the named tables concurrently as CSV with headers.

        Nulls and empty strings are written as empty fields, and nested columns as JSON. A sorted
        table keeps its row order when its part files are read in filename order.
        """
        run_concurrently(
            self.spark, *(partial(self._write_csv, *item) for item in tables.items())
        )

    def _write_csv(self, name: str, df: DataFrame) -> None:
        nested_columns = [column for column, dtype in df.dtypes if dtype.endswith(">")]
        if nested_columns:
            df = df.withColumns(
                {column: F.to_json(quoted(column)) for column in nested_columns}
            )
        writer = df.write.options(
            **_CSV_WRITE_OPTIONS, emptyValue="", maxRecordsPerFile=_ROWS_PER_FILE
        )
        writer.csv(self._replaceable(name), mode="overwrite")

    def read_csv(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a CSV result table, failing if a header or field does not match ``schema``."""
        reader = self.spark.read.options(
            **_CSV_WRITE_OPTIONS, multiLine=True, enforceSchema=False
        )
        return reader.csv(self.location(name), schema, mode="FAILFAST")

    def write_parquet(self, name: str, df: DataFrame) -> None:
        df.write.parquet(self._replaceable(name), mode="overwrite")

    def _replaceable(self, name: str) -> str:
        """Return the path to overwrite, raising ``InvalidInput`` if it has non-Spark files."""
        location = self.location(name)
        entries = list_folder(self.spark, location)
        if not all(entry.startswith(_SPARK_OUTPUT_PREFIXES) for entry in entries):
            raise InvalidInput(
                f"{location} holds files that are no results; choose another folder"
            )
        _log.info("writing %s", location)
        return location
