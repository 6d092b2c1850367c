"""Exact substring deduplication across documents using suffix arrays.

The corpus's suffixes are partitioned into blocks so that those with the same `min_bytes`-byte prefix share
a block (see `fragments`). Each block's suffix array is built bucket by bucket with a difference-cover sort
(see `suffix_sort`). Suffixes with the same prefix are then adjacent, and all except those with the smallest
document id mark a duplicate span. Hashes are used only for partitioning; matches are compared byte for byte.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    desc,
    isnotnull,
    shiftleft,
    sort_array,
    when,
    xxhash64,
)

from wayledger.llm.arrays import (
    bytes_and_offsets,
    is_in_duplicate_run,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    iter_slice_bounds,
    is_run_start,
)
from wayledger.llm.fragments import ANCHOR_BYTES, Fragments, split_into_fragments
from wayledger.llm.rows import pack_rows, unpack_rows, text_or_empty
from wayledger.llm.storage import materialize_and_clean_shuffles
from wayledger.llm.suffix_sort import SuffixSorter

BLOCK_SUFFIXES = 2_000_000
BLOCKS_PER_TASK = 4
# Beyond this many addresses (shuffle keys), packets would be too small to compress, so blocks share an address.
TARGET_ADDRESSES = 4096
# All blocks of an address go to one task. This limits that task's input to about 2 GB of the corpus.
MAX_BLOCKS_PER_ADDRESS = 1024
# Maximum number of hot keys sent to the tasks per anchor size. Omitted hot keys only make their blocks larger.
MAX_HOT_KEYS = 1 << 20

# Approximate number of suffixes sampled per block for hot key detection.
_SAMPLED_SUFFIXES = 20_000
_PACKET_SCHEMA = "address int, is_decided boolean, texts binary, places binary"
_SPAN_SCHEMA = "doc_id long, variant long, start int, length int"
_REMOVAL_SCHEMA = "n_removed long, removed_spans array<struct<start: long, end: long>>, kept_bytes binary"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 50, block_suffixes: int = BLOCK_SUFFIXES
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that also occurs in a document with a smaller id.

    Adds `n_bytes`, `n_removed`, `removed_spans` (merged ranges, as start and end offsets) and `kept_bytes`, which
    is binary because a span boundary may split a character. Matches are computed on the original input and never
    cross document boundaries. Repeats within a single document are kept, and null text is treated as empty.
    Rows with the same id are not deduplicated against each other, and rows with a null id are never matched.

    `block_suffixes` controls memory usage per task (about 70 bytes per suffix) and does not affect the result.
    """
    if min_bytes < 8:
        raise ValueError(f"Passages must be at least 8 bytes long, not {min_bytes}")
    keyed_df = _with_variant(docs)
    texts = keyed_df.filter(
        isnotnull("doc_id") & (F.length("data") >= min_bytes)
    ).select("doc_id", "variant", "data")
    spans = materialize_and_clean_shuffles(
        _find_duplicate_spans(texts, min_bytes, block_suffixes), "repeated-spans"
    )

    # Pack each span into a single long that sorts by start offset.
    packed_span = shiftleft(col("start").cast("long"), 32) + col("length")
    spans_by_text = spans.groupBy("doc_id", "variant").agg(
        sort_array(collect_set(packed_span)).alias("spans")
    )
    joined_df = keyed_df.join(
        materialize_and_clean_shuffles(spans_by_text, "spans-by-text"),
        ["doc_id", "variant"],
        "left",
    )
    deduplicated_df = joined_df.withColumn(
        "cut",
        arrow_udf(_remove_spans, _REMOVAL_SCHEMA)("data", coalesce("spans", array())),
    )
    outputs = {
        name: col("cut")[name] for name in ("n_removed", "removed_spans", "kept_bytes")
    }
    return unpack_rows(
        deduplicated_df, n_bytes=F.length("data").cast("long"), **outputs
    )


def _with_variant(docs: DataFrame) -> DataFrame:
    """Pack rows and add `variant`: a text hash for duplicate ids, otherwise 0 to keep shuffles small."""
    packed_df = pack_rows(
        docs, doc_id=col("doc_id").cast("long"), data=text_or_empty().cast("binary")
    )
    duplicate_ids = materialize_and_clean_shuffles(
        packed_df.groupBy("doc_id").count().filter("count > 1").hint("rebalance"),
        "shared-ids",
    )
    variant = when(isnotnull("count"), xxhash64("data")).otherwise(0)
    return (
        packed_df.join(duplicate_ids, "doc_id", "left")
        .withColumn("variant", variant)
        .drop("count")
    )


def _find_duplicate_spans(
    texts: DataFrame, length: int, block_suffixes: int
) -> DataFrame:
    """Return possibly overlapping spans that together cover the bytes to remove.

    Fragments are shuffled once, in compressed packets. When blocks share an address, the receiving task
    repacks its packets by block and sorts them on local disk, so it holds only one block in memory at a time.
    """
    num_blocks = ceil(
        (texts.agg(F.sum(F.length("data") - length + 1)).first()[0] or 1)
        / block_suffixes
    )
    blocks_per_address = min(
        ceil(num_blocks / TARGET_ADDRESSES), MAX_BLOCKS_PER_ADDRESS
    )
    hot_keys = _find_hot_keys(texts, length, block_suffixes)

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fragments, keys in split_into_fragments(batches, length, hot_keys):
            fragments.places["block"] = mix64(keys) % np.uint64(num_blocks)
            yield from _partition_fragments(fragments, blocks_per_address)

    def find_spans_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        packets = (packet for batch in batches for packet in batch.to_pylist())
        for _, block_packets in groupby(packets, itemgetter("address")):
            for spans in _find_spans_in_block(block_packets, length, block_suffixes):
                yield pa.record_batch(
                    {
                        name: spans[name].copy()
                        for name in ("doc_id", "variant", "start", "length")
                    }
                )

    target_partitions = max(
        ceil(num_blocks / BLOCKS_PER_TASK),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    num_partitions = min(target_partitions, ceil(num_blocks / blocks_per_address))
    packets_df = texts.mapInArrow(assign_blocks, _PACKET_SCHEMA).repartitionById(
        num_partitions, col("address")
    )
    if blocks_per_address > 1:
        packets_df = packets_df.mapInArrow(_repack_by_block, _PACKET_SCHEMA)
    return packets_df.sortWithinPartitions("address").mapInArrow(
        find_spans_in_partition, _SPAN_SCHEMA
    )


def _find_hot_keys(
    texts: DataFrame, length: int, block_suffixes: int
) -> list[np.ndarray]:
    """For each anchor size, estimate from a sample which keys would each fill more than half a block.

    Hot keys are spread across blocks to reduce skew. The choice of keys does not affect the result.
    """
    sample_fraction = min(1.0, _SAMPLED_SUFFIXES / block_suffixes)
    hot_keys = []

    def count_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fragments, keys in split_into_fragments(batches, length, hot_keys):
            earliest_rows = fragments.earliest()[0]
            suffix_counts = fragments.places["length"][earliest_rows] - (length - 1)
            yield pa.record_batch(
                {"key": keys[earliest_rows].view(np.int64), "suffixes": suffix_counts}
            )

    for _ in ANCHOR_BYTES:
        counts_by_key = (
            texts.sample(sample_fraction, seed=0)
            .mapInArrow(count_suffixes, "key long, suffixes int")
            .groupBy("key")
        )
        hot_keys_df = counts_by_key.agg(F.sum("suffixes").alias("load")).filter(
            col("load") > sample_fraction * block_suffixes / 2
        )
        keys = (
            hot_keys_df.orderBy(desc("load"))
            .limit(MAX_HOT_KEYS)
            .toArrow()["key"]
            .to_numpy()
        )
        if not len(keys):
            break
        hot_keys.append(np.sort(keys.view(np.uint64)))
    return hot_keys


def _partition_fragments(
    fragments: Fragments, blocks_per_address: int
) -> Iterator[pa.RecordBatch]:
    addresses = fragments.places["block"] // blocks_per_address
    earliest_rows, duplicate_rows = fragments.earliest()
    yield _build_packets(
        fragments, earliest_rows, addresses[earliest_rows], is_decided=False
    )
    # Exact duplicates of an earlier fragment skip the suffix sort. They still go to their own address,
    # so that a retried task sends each window to the same partition even if its input order changes.
    yield _build_packets(
        fragments, duplicate_rows, addresses[duplicate_rows], is_decided=True
    )


def _build_packets(
    fragments: Fragments, rows: np.ndarray, addresses: np.ndarray, is_decided: bool
) -> pa.RecordBatch:
    """Group the fragments at `rows` by address and build one compressed packet per group."""
    sort_order = np.argsort(addresses, kind="stable")
    group_starts = np.flatnonzero(is_run_start(addresses[sort_order]))
    texts, locations = fragments.take(rows[sort_order]).compress(
        np.append(group_starts, len(rows))
    )
    columns = {
        "address": pa.array(addresses[sort_order[group_starts]], pa.int32()),
        "is_decided": pa.array(np.full(len(group_starts), is_decided)),
        "texts": pa.array(texts, pa.binary()),
        "places": pa.array(locations, pa.binary()),
    }
    return pa.record_batch(columns)


def _repack_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repack packets with one address per block. Known duplicates (`is_decided`) pass through unchanged."""
    for batch in batches:
        yield batch.filter(batch["is_decided"])
        undecided = (packet for packet in batch.to_pylist() if not packet["is_decided"])
        if decompressed := [
            Fragments.decompress(packet["texts"], packet["places"])
            for packet in undecided
        ]:
            yield from _partition_fragments(
                Fragments.concatenate(decompressed), blocks_per_address=1
            )


def _find_spans_in_block(
    packets: Iterable[dict], length: int, block_suffixes: int
) -> Iterator[np.ndarray]:
    """Yield the duplicate spans of one block, deduplicating fragments incrementally to limit memory usage."""
    buffer = []
    buffered_bytes = 0
    buffer_limit = 8 * block_suffixes
    for packet in packets:
        fragments = Fragments.decompress(packet["texts"], packet["places"])
        if packet["is_decided"]:
            yield fragments.places
            continue
        buffer.append(fragments)
        buffered_bytes += fragments.texts.nbytes
        if buffered_bytes > buffer_limit:
            yield _deduplicate_fragments(buffer)
            buffered_bytes = buffer[0].texts.nbytes
            buffer_limit = max(buffer_limit, 2 * buffered_bytes)
    if buffer:
        yield _deduplicate_fragments(buffer)
        yield _spans_from_suffix_array(buffer[0], length)


def _deduplicate_fragments(buffer: list[Fragments]) -> np.ndarray:
    """Compact `buffer` in place into one deduplicated element and return the locations of the removed duplicates."""
    fragments = Fragments.concatenate(buffer)
    earliest_rows, duplicate_rows = fragments.earliest()
    buffer[:] = [fragments.take(earliest_rows)]
    return fragments.places[duplicate_rows]


def _spans_from_suffix_array(fragments: Fragments, length: int) -> np.ndarray:
    data, offsets = bytes_and_offsets(fragments.texts)
    sorter = SuffixSorter(data)
    is_duplicate = np.zeros(len(data) + 1, bool)
    byte_to_fragment = np.repeat(
        np.arange(len(fragments.places), dtype=np.int32), np.diff(offsets)
    )
    for suffixes in sorter.sorted_buckets(
        concat_ranges(offsets[:-1], np.diff(offsets) - length + 1).astype(np.int32)
    ):
        is_first = ~sorter.repeats_previous(suffixes, length)
        match_indices = np.flatnonzero(is_in_duplicate_run(is_first))
        suffixes = suffixes[match_indices]
        is_first = is_first[match_indices]
        doc_ids = fragments.places["doc_id"][byte_to_fragment[suffixes]]
        min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_first))[
            np.cumsum(is_first) - 1
        ]
        is_duplicate[suffixes[doc_ids > min_doc_ids]] = True

    starts, stops = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    spans = fragments.places[byte_to_fragment[starts]]
    spans["start"] += starts - offsets[byte_to_fragment[starts]]
    spans["length"] = stops - starts + length - 1
    return spans


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, span_lists in batches:
        for start, stop in iter_slice_bounds(texts):
            merged = [
                _merge_spans(spans.values.to_numpy())
                for spans in span_lists[start:stop]
            ]
            kept_bytes = [
                _remove_byte_ranges(text, ranges)
                for text, ranges in zip(texts[start:stop].to_pylist(), merged)
            ]
            removed_spans = pa.StructArray.from_arrays(
                list(np.concatenate(merged).T.copy()), ["start", "end"]
            )
            fields = {
                "n_removed": pa.array(
                    [np.diff(ranges).sum() for ranges in merged], pa.int64()
                ),
                "removed_spans": pa.ListArray.from_arrays(
                    lengths_to_offsets(list(map(len, merged))).astype(np.int32),
                    removed_spans,
                ),
                "kept_bytes": pa.array(kept_bytes, pa.binary()),
            }
            yield pa.StructArray.from_arrays(fields.values(), fields)


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans into (start, end) ranges. `spans` must be packed and sorted."""
    if not len(spans):
        return np.empty((0, 2), np.int64)
    starts = spans >> 32
    ends = np.maximum.accumulate(starts + (spans & 0xFFFFFFFF))
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.stack((starts[np.append(0, gaps + 1)], ends[np.append(gaps, -1)]), axis=1)


def _remove_byte_ranges(text: bytes, ranges: np.ndarray) -> bytes:
    boundaries = [0, *ranges.ravel().tolist(), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
