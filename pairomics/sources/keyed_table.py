"""Upserts into plain Parquet, with cost proportional to the change set rather than the table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pairomics.functions.expressions import quoted, aggregate_by
from pairomics.operators.skew import skew_join
from pairomics.settings import Keys
from pairomics.workspace import list_folder, remove_scratch_folder

_SNAPSHOTS_DIR = "snapshots"
_CHANGES_DIR = "changes"


class KeyedTable:
    """A merge-on-read table stored as a snapshot followed by versioned change sets.

    Reads return the latest version of each key. Every write goes to a new directory, which becomes
    visible only once Spark writes its ``_SUCCESS`` marker. An interrupted write therefore leaves the
    table unchanged, and nothing is overwritten. Versions older than the latest snapshot are no
    longer read; a writer deletes those it wrote itself one compaction later, so that in-flight
    reads can finish. Concurrent writers are not supported.

    If ``schema`` is given, reading a table that was never written returns an empty DataFrame.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Keys,
        schema: StructType | None = None,
        max_change_sets: int = 64,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.schema = schema
        self.max_change_sets = max_change_sets
        self._written: dict[int, str] = {}

    def exists(self) -> bool:
        return self._current()[0] is not None

    def upsert(self, df: DataFrame, replacing: DataFrame | None = None) -> None:
        """Upsert ``df``, replacing all existing rows for its keys. A key may have multiple rows.

        Keys that are listed in ``replacing`` and have no new rows are deleted.
        """
        snapshot_version, change_versions = self._current()
        if snapshot_version is None:
            self._write(_SNAPSHOTS_DIR, df)
            return
        changes_df = df.selectExpr("*", "true AS _live")
        if replacing is not None:
            changes_df = changes_df.unionByName(
                replacing.select(self.key), allowMissingColumns=True
            )
        self._write(_CHANGES_DIR, changes_df)
        if len(change_versions) >= self.max_change_sets:
            self.compact()

    def compact(self) -> None:
        """Merge the change sets into a new snapshot, which can be read without joins."""
        previous_version = self._current()[0] or 0
        self._write(_SNAPSHOTS_DIR, self.read())
        for version in [
            version for version in self._written if version < previous_version
        ]:
            remove_scratch_folder(self.spark, self._written.pop(version))

    def read(self) -> DataFrame:
        """Return a point-in-time view of the table, valid until the second compaction after this call."""
        snapshot_version, change_versions = self._current()
        if snapshot_version is None:
            if self.schema is None:
                raise FileNotFoundError(f"no table has been written at {self.path}")
            return self.spark.createDataFrame([], self.schema)
        schema = (
            self.schema
            or self.spark.read.parquet(
                self._folder(_SNAPSHOTS_DIR, snapshot_version)
            ).schema
        )
        columns = [quoted(name) for name in schema.names]
        snapshot_df = self._scan(_SNAPSHOTS_DIR, [snapshot_version], schema).select(
            columns
        )
        if not change_versions:
            return snapshot_df

        changes_df = self._scan(_CHANGES_DIR, change_versions, schema)
        latest_versions = aggregate_by(changes_df, self.key, _version="max(_version)")
        if len(change_versions) > 1:
            changes_df = skew_join(
                changes_df, latest_versions, [*self.key, "_version"], "left_semi"
            )
        unchanged_df = skew_join(snapshot_df, latest_versions, self.key, "left_anti")
        return unchanged_df.select(columns).union(
            changes_df.filter("_live").select(columns)
        )

    def _current(self) -> tuple[int | None, list[int]]:
        """Return the versions of the latest committed snapshot and of later committed change sets."""
        newest_first = reversed(self._versions(_SNAPSHOTS_DIR))
        snapshot_version = next(
            (v for v in newest_first if self._is_complete(_SNAPSHOTS_DIR, v)), None
        )
        if snapshot_version is None:
            return None, []
        change_versions = [
            version
            for version in self._versions(_CHANGES_DIR)
            if version > snapshot_version
        ]
        return snapshot_version, [
            version
            for version in change_versions
            if self._is_complete(_CHANGES_DIR, version)
        ]

    def _scan(self, subdir: str, versions: list[int], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(
            f"{schema.toDDL()}, _live boolean, _version bigint"
        )
        paths = [self._folder(subdir, version) for version in versions]
        return reader.option("basePath", f"{self.path}/{subdir}").parquet(*paths)

    def _write(self, subdir: str, df: DataFrame) -> None:
        version = (
            max(
                self._versions(_SNAPSHOTS_DIR) + self._versions(_CHANGES_DIR), default=0
            )
            + 1
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(self._folder(subdir, version))
        self._written[version] = self._folder(subdir, version)

    def _folder(self, subdir: str, version: int) -> str:
        return f"{self.path}/{subdir}/_version={version}"

    def _versions(self, subdir: str) -> list[int]:
        names = list_folder(self.spark, f"{self.path}/{subdir}")
        return sorted(
            int(name.partition("=")[2])
            for name in names
            if name.startswith("_version=")
        )

    def _is_complete(self, subdir: str, version: int) -> bool:
        return bool(
            list_folder(self.spark, f"{self._folder(subdir, version)}/_SUCCESS")
        )
