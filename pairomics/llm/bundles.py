"""Record storage in seekable Zstandard bundles, with an index from record id to location.

Each task attempt writes uniquely named bundles through PyArrow's file systems. Spark commits the
index, and only the bundles it references belong to the store. A failed or retried task may
therefore leave an orphaned file, but never causes missing or duplicate records.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from zstandard import ZstdError

from pairomics.functions.expressions import literal, aggregate_by
from pairomics.llm.seekable import FrameReader, FrameWriter
from pairomics.session import get_parallelism
from pairomics.settings import InvalidInput
from pairomics.workspace import get_qualified_uri, list_folder

INDEX_COLUMNS = (
    "record_id string, kind string, bundle string, frame long, offset long, length long"
)

_FRAMES_PER_READ = 16
# Maps Hadoop URI schemes to their PyArrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class BundleLayout:
    """Uncompressed bytes per frame, compressed bytes per bundle, and the compression ``level``.

    Larger frames compress better, while smaller frames make lookups cheaper.
    """

    frame_bytes: int = 2**18
    bundle_bytes: int = 2**27
    level: int = 3


class BundleStore:
    """A store with ``bundles`` and ``index`` directories under a ``path`` all executors can access."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = str(path).rstrip("/")
        self._bundles = to_arrow_uri(get_qualified_uri(spark, f"{self._path}/bundles"))

    def write(self, records: DataFrame, suffix: str, layout: BundleLayout) -> None:
        """Write each binary ``record``, indexed by ``record_id`` and ``kind``. The path must be empty."""
        if list_folder(self._spark, self._path):
            raise InvalidInput(f"{self._path} is not empty")
        bundles_uri = self._bundles

        def write_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = _iter_rows(batches)
            for first_row in rows:
                yield _write_bundle(
                    chain([first_row], rows), bundles_uri, suffix, layout
                )

        index = records.select("record_id", "kind", "record").mapInArrow(
            write_bundles, INDEX_COLUMNS
        )
        index.write.parquet(f"{self._path}/index")

    @property
    def index(self) -> DataFrame:
        """Each record's ``bundle`` and ``frame``, and its ``offset`` and ``length`` in that frame."""
        return self._spark.read.schema(INDEX_COLUMNS).parquet(f"{self._path}/index")

    @property
    def files(self) -> DataFrame:
        """The ``path`` and the number of ``records`` of every bundle, for readers without the index."""
        record_counts = aggregate_by(self.index, ["bundle"], records="count(*)")
        path_prefix = literal(f"{self._path}/bundles/")
        return record_counts.selectExpr(
            f"concat({path_prefix}, bundle) AS path", "records"
        )

    def read(self, index_entries: DataFrame) -> DataFrame:
        """Read the ``record`` for each index entry. Only the required frames are read, once each."""
        bundles_uri = self._bundles

        def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(bundles_uri)
            for bundle, bundle_entries in groupby(_iter_rows(batches), itemgetter(0)):
                with fs.open_input_file(f"{root}/{bundle}") as source:
                    reader = FrameReader(source)
                    for frame_index, frame_entries in groupby(
                        bundle_entries, itemgetter(1)
                    ):
                        frame = reader.frame(frame_index)
                        records = [
                            frame[start : start + length]
                            for _, _, start, length in frame_entries
                        ]
                        yield pa.record_batch({"record": records})

        locations = index_entries.select("bundle", "frame", "offset", "length")
        frame_group = F.expr(f"frame DIV {_FRAMES_PER_READ}")
        partitioned = locations.repartition(
            get_parallelism(locations), "bundle", frame_group
        )
        return partitioned.sortWithinPartitions("bundle", "frame").mapInArrow(
            read_frames, "record binary"
        )

    def damaged_frames(self) -> DataFrame:
        """Return the ``bundle``, ``frame`` and ``problem`` of each unreadable frame in the index."""
        bundles_uri = self._bundles

        def check_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(bundles_uri)
            for bundle, last_frame in _iter_rows(batches):
                if errors := _find_corrupt_frames(
                    fs, f"{root}/{bundle}", range(last_frame + 1)
                ):
                    columns = [
                        [bundle] * len(errors),
                        list(errors),
                        list(errors.values()),
                    ]
                    yield pa.record_batch(columns, names=["bundle", "frame", "problem"])

        bundles = aggregate_by(self.index, ["bundle"], last="max(frame)")
        partitioned = bundles.repartition(get_parallelism(bundles), "bundle")
        return partitioned.mapInArrow(
            check_frames, "bundle string, frame long, problem string"
        )


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI to one that PyArrow accepts."""
    scheme, location = hadoop_uri.split(":", 1)
    return f"{_SCHEME_ALIASES.get(scheme, scheme)}:{location}"


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)


def _find_corrupt_frames(fs: FileSystem, path: str, frames: range) -> dict[int, str]:
    """Map corrupt frames to error codes. File system errors propagate so that Spark retries the task."""
    if fs.get_file_info(path).type == FileType.NotFound:
        return dict.fromkeys(frames, "missing_bundle")
    errors = {}
    with fs.open_input_file(path) as source:
        try:
            reader = FrameReader(source)
        except ValueError:
            return dict.fromkeys(frames, "bad_seek_table")
        if len(reader) != len(frames) or reader.compressed_bytes > source.size():
            return dict.fromkeys(frames, "bad_seek_table")
        for frame_index in frames:
            try:
                reader.frame(frame_index)
            except ZstdError:
                errors[frame_index] = "bad_frame"
    return errors


def _write_bundle(
    rows: Iterator[tuple], bundles_uri: str, suffix: str, layout: BundleLayout
) -> pa.RecordBatch:
    """Write rows until one bundle is full or the input ends, and return their index entries."""
    fs, root = FileSystem.from_uri(bundles_uri)
    fs.create_dir(root)
    filename = f"{uuid.uuid4().hex}{suffix}.zst"
    entries = []
    with fs.open_output_stream(f"{root}/{filename}", compression=None) as sink:
        writer = FrameWriter(sink, layout.frame_bytes, layout.level)
        for record_id, kind, record in rows:
            entries.append(
                (record_id, kind, filename, *writer.add(record), len(record))
            )
            if sink.tell() >= layout.bundle_bytes:
                break
        writer.finish()
    column_names = [column.split()[0] for column in INDEX_COLUMNS.split(",")]
    return pa.record_batch(list(map(list, zip(*entries))), names=column_names)
