"""Size-balanced sharding with a fixed number of virtual slots.

Each record is permanently assigned to a slot by its hash. Only the small slot-to-shard map changes, so
rebalancing moves whole slots without rehashing records. Everything here runs as Spark SQL. Unpartitioned
windows process only one row per slot.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    desc,
    greatest,
    isnotnull,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from wayledger.llm.rows import pack_rows, unpack_rows, text_or_empty
from wayledger.llm.storage import materialize_and_clean_shuffles
from wayledger.paths import SharedPath

DEFAULT_SLOTS = 4096
# Slot maps must be small enough to broadcast.
MAX_SLOTS = 1 << 20

_MAP_SCHEMA = "virtual_slot int, shard int, bytes long"


def assign_virtual_slots(docs: DataFrame, slots: int = DEFAULT_SLOTS) -> DataFrame:
    """Add `size` (the text's UTF-8 byte length plus a separator), `text_crc32` and `virtual_slot`.

    Null text is treated as empty. The slot is a hash of both id and text, so duplicate texts, duplicate ids
    and null ids are spread across slots. Rows with the same id and text share a slot. Existing columns are
    preserved unless they share a name with an output column.
    """
    checksum = crc32(text_or_empty().cast("binary"))
    sized_df = docs.withColumns(
        {"size": octet_length(text_or_empty()).cast("long") + 1, "text_crc32": checksum}
    )
    record_hash = xxhash64(col("doc_id").cast("long"), "text_crc32")
    return sized_df.withColumn(
        "virtual_slot", pmod(record_hash, lit(slots)).cast("int")
    )


class SlotMapStore:
    """Stores immutable versions of a (virtual_slot, shard, bytes) map under `base_path`."""

    def __init__(self, spark: SparkSession, base_path: str, slots: int = DEFAULT_SLOTS):
        if not 0 < slots <= MAX_SLOTS:
            raise ValueError(f"Use 1 to {MAX_SLOTS} slots, not {slots}")
        self._spark = spark
        self._folder = SharedPath(spark, base_path)
        self._slots = slots

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return [
            version
            for version in self._begun()
            if (self._path(version) / "_SUCCESS").exists()
        ]

    def read(self, version: int) -> DataFrame:
        slot_map = self._spark.read.schema(_MAP_SCHEMA).parquet(
            str(self._path(version))
        )
        if (slot_count := slot_map.count()) != self._slots:
            raise ValueError(
                f"Version {version} has {slot_count} slots, not {self._slots}"
            )
        return slot_map

    def rebalance(self, slotted_df: DataFrame, num_shards: int) -> int:
        """Write a map that balances the bytes of `slotted_df` across `num_shards` shards and return its version.

        Starts from the latest map and moves slots only as needed. The first map starts from a round-robin
        assignment by descending size. Ties are broken by slot number, a slot larger than the target shard size
        gets its own shard, and empty slots (all of them, for empty input) stay evenly distributed.
        """
        if not 0 < num_shards <= self._slots:
            raise ValueError(f"Use 1 to {self._slots} shards, not {num_shards}")
        all_slots = self._spark.range(self._slots, numPartitions=1).selectExpr(
            "int(id) virtual_slot", "0L size"
        )
        sizes = slotted_df.select("virtual_slot", "size").union(all_slots)
        slot_sizes = sizes.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
        if versions := self.versions():
            current_map = slot_sizes.join(
                broadcast(self.read(versions[-1]).drop("bytes")), "virtual_slot"
            )
        else:
            current_map = slot_sizes.withColumn(
                "shard", (row_number().over(_largest_first_window()) - 1) % num_shards
            )

        version = max(self._begun(), default=0) + 1
        rebalanced_map = _rebalance_slots(
            materialize_and_clean_shuffles(current_map.repartition(1), "slot-loads"),
            num_shards,
        )
        rebalanced_map.repartition(1).write.parquet(str(self._path(version)))
        return version

    def _begun(self) -> list[int]:
        names = (name.partition("version=")[2] for name in self._folder.child_names())
        return sorted(int(name) for name in names if name.isdigit())

    def _path(self, version: int) -> SharedPath:
        return self._folder / f"version={version}"


def assign_shards(slotted_df: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add `shard` and `position`, the record's contiguous zero-based index within its shard.

    Records are ordered by slot, id (nulls first) and checksum, so duplicates are adjacent. Rows are numbered
    within each slot and offset by the row count of the preceding slots, so no task has to process a whole shard.
    `slotted_df` is read twice.
    """
    slot_counts = (
        slotted_df.groupBy("virtual_slot")
        .count()
        .join(broadcast(slot_map), "virtual_slot")
    )
    preceding_count = _sum_before(
        col("count"), Window.partitionBy("shard").orderBy("virtual_slot")
    )
    slot_offsets = slot_counts.select(
        "virtual_slot", "shard", preceding_count.alias("start")
    )
    slot_window = Window.partitionBy("virtual_slot").orderBy(
        "row.doc_id", "row.text_crc32"
    )
    numbered_df = pack_rows(slotted_df, virtual_slot=col("virtual_slot")).withColumn(
        "no", row_number().over(slot_window)
    )
    joined_df = numbered_df.join(broadcast(slot_offsets), "virtual_slot")
    return unpack_rows(
        joined_df, shard=col("shard"), position=col("start") + col("no") - 1
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new table partitioned by shard. Rows are already partitioned by slot, so no shuffle is needed."""
    sharded_df.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)


def _rebalance_slots(current_map: DataFrame, num_shards: int) -> DataFrame:
    """Move the smallest slots of overloaded shards, and all slots of removed shards, to shards with spare capacity."""
    target_bytes = current_map.agg(F.sum("bytes")).first()[0] / num_shards
    slot_bytes = col("bytes")
    preceding_bytes = _sum_before(
        col("bytes"), _largest_first_window().partitionBy("shard")
    )
    fits = (col("shard") < num_shards) & (
        (preceding_bytes == 0) | (preceding_bytes + slot_bytes / 2 <= target_bytes)
    )
    flagged_slots = current_map.withColumn(
        "stays", fits | (slot_bytes == 0)
    ).withColumn("shard", col("shard") % num_shards)
    retained_slots = flagged_slots.filter("stays").drop("stays")
    slots_to_move = flagged_slots.filter("NOT stays")

    all_shards = current_map.sparkSession.range(num_shards, numPartitions=1).selectExpr(
        "int(id) shard", "0L bytes"
    )
    spare_capacity = greatest(target_bytes - F.sum("bytes"), lit(1e-9)).alias("room")
    shard_capacities = (
        retained_slots.select("shard", "bytes")
        .union(all_shards)
        .groupBy("shard")
        .agg(spare_capacity)
    )

    # Normalize cumulative capacities and slot sizes to [0, 1]. Assign each slot to the shard covering its midpoint.
    global_window = Window.partitionBy()
    range_start = _sum_before(col("room"), Window.orderBy("shard")) / F.sum(
        "room"
    ).over(global_window)
    midpoint = (
        _sum_before(slot_bytes, _largest_first_window()) + slot_bytes / 2
    ) / F.sum(slot_bytes).over(global_window)
    range_points = slots_to_move.select(
        "virtual_slot", "bytes", midpoint.alias("at")
    ).unionByName(
        shard_capacities.select("shard", range_start.alias("at")),
        allowMissingColumns=True,
    )
    moved_slots = range_points.withColumn(
        "shard", F.max("shard").over(Window.orderBy("at"))
    ).filter(isnotnull("virtual_slot"))
    return retained_slots.unionByName(moved_slots.drop("at")).select(
        "virtual_slot", "shard", "bytes"
    )


def _largest_first_window() -> WindowSpec:
    return Window.orderBy(desc("bytes"), "virtual_slot")


def _sum_before(value: Column, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
