import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, lit, repeat, when

from tests.llm.texts import (
    preserves_clashing_columns,
    make_documents_df,
    with_clashing_columns,
)
from wayledger.llm.jobs import shard_layout
from wayledger.llm.sharding import (
    SlotMapStore,
    assign_shards,
    assign_virtual_slots,
    write_shards,
)


def has_contiguous_positions(rows: list, position_col: str) -> bool:
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row.shard].append(row[position_col])
    return all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def shard_bytes(slot_map: list) -> Counter:
    totals = Counter()
    for row in slot_map:
        totals[row.shard] += row.bytes
    return totals


def test_shard_sizes_are_balanced_on_sample_data(spark, sample_dir):
    rows = shard_layout(spark, sample_dir).collect()
    sizes = [sum(row.size for row in rows if row.shard == shard) for shard in range(8)]
    assert len(rows) == 1000 and max(sizes) < 1.02 * min(sizes)
    assert has_contiguous_positions(rows, "slot")


def test_rebalance_updates_slot_map_incrementally(spark, folder):
    text = when(col("id") % 3 == 0, "one hot text").otherwise(
        repeat(lit("x"), expr("int(id % 40)"))
    )
    docs_with_slots = assign_virtual_slots(
        spark.range(30_000).select(col("id").alias("doc_id"), text.alias("text"))
    )
    store = SlotMapStore(spark, folder)
    initial = sorted(store.read(store.rebalance(docs_with_slots, 4)).collect())
    Path(folder, "version=2").mkdir()
    scaled_up, scaled_down = (
        sorted(store.read(store.rebalance(docs_with_slots, n_shards)).collect())
        for n_shards in (5, 3)
    )

    assert store.versions() == [1, 3, 4] and sorted(store.read(1).collect()) == initial
    assert {
        new.shard for old, new in zip(initial, scaled_up) if old.shard != new.shard
    } == {4}
    assert all(
        old.shard == new.shard
        for old, new in zip(scaled_up, scaled_down)
        if old.shard < 3
    )
    for slot_map, n_shards in ((initial, 4), (scaled_up, 5), (scaled_down, 3)):
        totals = shard_bytes(slot_map)
        assert sorted(totals) == list(range(n_shards)) and max(
            totals.values()
        ) < 1.01 * min(totals.values())
    with pytest.raises(ValueError, match="4096 slots"):
        SlotMapStore(spark, folder, slots=64).read(1)


def test_shards_and_writes_edge_case_rows(spark, folder):
    edge_case_rows = [
        (1, None),
        (2, ""),
        (None, "é"),
        (None, "é"),
        (3, "a"),
        (3, "b"),
        (4, "long " * 400_000),
    ]
    docs_with_slots = assign_virtual_slots(
        with_clashing_columns(make_documents_df(spark, edge_case_rows)).withColumn(
            "shard", lit("old")
        )
    )
    store = SlotMapStore(spark, f"{folder}/maps")
    write_shards(
        assign_shards(docs_with_slots, store.read(store.rebalance(docs_with_slots, 2))),
        f"{folder}/shards",
    )
    rows = spark.read.parquet(f"{folder}/shards").collect()
    encoded = [(row.text or "").encode() for row in rows]
    assert [(row.size, row.text_crc32) for row in rows] == [
        (len(data) + 1, zlib.crc32(data)) for data in encoded
    ]
    assert sorted(Counter(row.shard for row in rows).values()) == [1, 6]
    assert has_contiguous_positions(rows, "position") and preserves_clashing_columns(
        rows
    )


def test_empty_input_produces_balanced_slot_map(spark, folder):
    docs_with_slots = assign_virtual_slots(make_documents_df(spark, []), 64)
    store = SlotMapStore(spark, folder, 64)
    slot_map = store.read(store.rebalance(docs_with_slots, 8))
    assert Counter(row.shard for row in slot_map.collect()) == dict.fromkeys(
        range(8), 8
    )
    assert assign_shards(docs_with_slots, slot_map).count() == 0
