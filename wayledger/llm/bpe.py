"""Byte-pair encoding (BPE) and decoding of a corpus with a pretrained tokenizer."""

from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce

from wayledger.llm.arrays import lengths_to_offsets, iter_text_slices
from wayledger.llm.rows import valid_utf8_text, with_struct_fields
from wayledger.llm.tokenizer_files import PreTokenizer, read_tokenizer

# Maximum number of short pieces whose token ids are cached per worker (about 100 MB).
MAX_CACHED_PIECES = 600_000
_MAX_CACHED_PIECE_LENGTH = 48
_TOMBSTONE = -1


def encode(
    docs_df: DataFrame, tokenizer_path: str, round_trip: bool = False
) -> DataFrame:
    """Tokenize each text, adding `token_ids` and `n_tokens`, plus `decoded` if `round_trip` is set.

    `tokenizer_path` is a `tokenizers` JSON file on the driver. No truncation, padding or extra tokens are applied;
    special tokens that appear literally in a text map to their ids. Null and empty texts produce no ids and decode
    to the empty string. Rows are encoded independently without a shuffle, so duplicates are preserved and empty
    input produces empty output. Other columns pass through unless an output column has the same name.
    """
    tokenizer = _broadcast_tokenizer(docs_df, tokenizer_path)

    @arrow_udf(
        "token_ids array<int>, n_tokens long"
        + (", decoded string" if round_trip else "")
    )
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _get_worker_codec(tokenizer)
        for texts in iter_text_slices(batches):
            ids = codec.encode(texts)
            fields = {
                "token_ids": ids,
                "n_tokens": ids.value_lengths().cast(pa.int64()),
            }
            if round_trip:
                fields["decoded"] = codec.decode(ids)
            yield pa.StructArray.from_arrays(fields.values(), fields)

    return with_struct_fields(docs_df, encode_batches(valid_utf8_text()))


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `decoded` by joining the vocabulary strings for `token_ids`. Null and unknown ids are skipped."""
    tokenizer = _broadcast_tokenizer(df, tokenizer_path)

    @arrow_udf("string")
    def decode_batch(ids: pa.Array) -> pa.Array:
        return _get_worker_codec(tokenizer).decode(ids)

    valid_ids = F.filter(
        "token_ids",
        lambda token_id: token_id.between(0, len(tokenizer.value["spellings"]) - 1),
    )
    return df.withColumn("decoded", decode_batch(coalesce(valid_ids, F.array())))


def merge_symbols(
    symbols: list[int], ranks: dict[tuple[int, int], int], merged_ids: list[int]
) -> list[int]:
    """Apply BPE merges in O(n log n), lowest rank first and leftmost on ties. Mutates `symbols`.

    The symbols form a doubly linked list, and a min-heap holds the (rank, position) of mergeable pairs.
    Entries invalidated by a merge are deleted lazily: they stay in the heap and are skipped when popped.
    """
    get_rank, end = ranks.get, len(symbols)
    heap = [
        (rank, pos)
        for pos, rank in enumerate(map(get_rank, zip(symbols, symbols[1:])))
        if rank is not None
    ]
    heapify(heap)
    # One unmergeable sentinel guards both ends: it follows the last symbol and is also at index -1.
    symbols.append(_TOMBSTONE)
    prev_pos = list(range(-1, end))
    next_pos = list(range(1, end + 2))
    while heap:
        rank, pos = heappop(heap)
        second_pos = next_pos[pos]
        if get_rank((symbols[pos], symbols[second_pos])) != rank:
            continue
        symbols[pos] = merged_id = merged_ids[rank]
        symbols[second_pos] = _TOMBSTONE
        left, right = prev_pos[pos], next_pos[second_pos]
        next_pos[pos], prev_pos[right] = right, pos
        if (rank := get_rank((symbols[left], merged_id))) is not None:
            heappush(heap, (rank, left))
        if (rank := get_rank((merged_id, symbols[right]))) is not None:
            heappush(heap, (rank, pos))
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


class _PieceIdCache(dict):
    """Cache mapping text pieces to token ids packed as 32-bit integers. Runs BPE on a cache miss."""

    def __init__(self, tokenizer: dict):
        super().__init__()
        self._byte_ids = tokenizer["byte_ids"]
        self._last_byte_ids = tokenizer["last_byte_ids"]
        self._ranks = tokenizer["ranks"]
        self._merged_ids = tokenizer["merged_ids"]

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        symbols = [self._byte_ids[byte] for byte in data]
        symbols[-1] = self._last_byte_ids[data[-1]]
        ids = array(
            "i", merge_symbols(symbols, self._ranks, self._merged_ids)
        ).tobytes()
        if len(self) >= MAX_CACHED_PIECES:
            # Evict the newest entries, since frequent pieces tend to be cached early.
            for _ in range(MAX_CACHED_PIECES // 8):
                self.popitem()
        if len(data) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids


class _Codec:
    def __init__(self, tokenizer: dict):
        self._splitter = PreTokenizer(tokenizer["front_end"], tokenizer["special_ids"])
        self._special_ids = {
            token: array("i", [idx]).tobytes()
            for token, idx in tokenizer["special_ids"].items()
        }
        self._piece_ids = _PieceIdCache(tokenizer)
        self._spellings = pa.array(tokenizer["spellings"], pa.binary())
        self._separator = tokenizer["separator"]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        packed = [self._encode_text(text) for text in texts.to_pylist()]
        offsets = lengths_to_offsets([len(ids) // 4 for ids in packed]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy()).astype(np.int32)
        tokens = pa.ListArray.from_arrays(offsets, self._spellings.take(ids.flatten()))
        joined = pc.binary_join(tokens, self._separator).to_pylist()
        return pa.array([data.decode(errors="replace") for data in joined], pa.string())

    def _encode_text(self, text: str) -> bytes:
        parts = []
        for pieces, special_token in self._splitter.split(text):
            parts += map(self._piece_ids.__getitem__, pieces)
            parts.append(self._special_ids.get(special_token, b""))
        return b"".join(parts)


def _broadcast_tokenizer(df: DataFrame, tokenizer_path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))


def _get_worker_codec(tokenizer: Broadcast) -> _Codec:
    """Get or create the worker's codec. Storing it in the broadcast value keeps its cache warm across tasks."""
    worker_state = tokenizer.value
    if "codec" not in worker_state:
        worker_state["codec"] = _Codec(worker_state)
    return worker_state["codec"]
