"""A log-structured table with one write per micro-batch, compacted into a small number of segments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wayledger.operators.latest import last_per_key
from wayledger.paths import SharedPath
from wayledger.schemas import LONG, schema_of
from wayledger.sources.tables import Table

_COMPACTION_BASE = 4
_WRITE_MARKER_PREFIX = "_written-"


class BatchLog:
    """Stores rows tagged with the `batch_id` that wrote them. A retried batch overwrites its own rows.

    Compaction is tiered: each base-4 digit of the write count is the number of segment folders at that level.
    When a digit carries, the lower-level segments are compacted into one and their folders can be reused. So
    n batches use O(log n) folders, and each row is rewritten O(log n) times. Files are sorted by `key`; with
    `latest_only`, compaction keeps only the latest row per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        latest_only: bool = False,
    ):
        self._spark = spark
        self._folder = SharedPath(spark, path)
        self._schema = schema_of(schema, batch_id=LONG)
        self._key = key
        self._latest_only = latest_only

    def write(self, batch_id: int, df: DataFrame) -> None:
        write_count = self._writes_before(batch_id)
        old_segments = _get_segment_folders(write_count)
        new_segments = _get_segment_folders(write_count + 1)
        df = df.withColumn("batch_id", lit(batch_id).cast(LONG)).select(
            self._schema.names
        )
        if segments_to_compact := [
            segment for segment in old_segments if segment not in new_segments
        ]:
            df = df.unionByName(self._read(segments_to_compact))
            df = (
                last_per_key(df, self._key, ["batch_id"])
                if self._latest_only
                else df.hint("rebalance")
            )
        table = self._table(new_segments[0])
        table.overwrite(df.sortWithinPartitions(*self._key))
        (table.folder / f"{_WRITE_MARKER_PREFIX}{write_count + 1},{batch_id}").touch()

    def extend_last_batch(self, df: DataFrame) -> None:
        write_count, batch_id = self._last_write()
        if write_count:
            self._table(_get_segment_folders(write_count)[0]).append(
                df.withColumn("batch_id", lit(batch_id).cast(LONG))
            )

    def last_batch_id(self) -> int | None:
        return self._last_write()[1]

    def read(self) -> DataFrame:
        """Return all rows. Consume the result before the next write, which may overwrite one of its segments."""
        return self._read(_get_segment_folders(self._last_write()[0]))

    def before(self, batch_id: int) -> DataFrame:
        """Return the rows written before the currently running batch, `batch_id`."""
        return self._read(_get_segment_folders(self._writes_before(batch_id)))

    def latest(self) -> DataFrame:
        """Return the latest row per key across all batches."""
        return last_per_key(self.read(), self._key, ["batch_id"]).drop("batch_id")

    def _last_write(self) -> tuple[int, int | None]:
        file_names = (
            name
            for segment in self._folder.child_names()
            for name in (self._folder / segment).child_names()
        )
        markers = (
            name.removeprefix(_WRITE_MARKER_PREFIX).split(",")
            for name in file_names
            if name.startswith(_WRITE_MARKER_PREFIX)
        )
        return max(
            ((int(write_count), int(batch_id)) for write_count, batch_id in markers),
            default=(0, None),
        )

    def _writes_before(self, batch_id: int) -> int:
        write_count, last_batch_id = self._last_write()
        return write_count - (last_batch_id == batch_id)

    def _table(self, segment: str) -> Table:
        return Table(self._spark, f"{self._folder}/{segment}", self._schema)

    def _read(self, segments: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self._folder}/{segment}" for segment in segments)
        )


def _get_segment_folders(write_count: int) -> list[str]:
    """Return the active segment folders after `write_count` writes, newest first."""
    segment_counts = (
        write_count // _COMPACTION_BASE**level % _COMPACTION_BASE
        for level in range(write_count.bit_length())
    )
    return [
        f"level-{level}-{index}"
        for level, count in enumerate(segment_counts)
        for index in range(count, 0, -1)
    ]
