"""Sequence packing of documents into training windows using multiway differencing (Karmarkar and Karp, 1982)."""

import heapq
import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from shopvoice.llm.texts import (
    build_binary_array,
    flatten_binary_array,
    ragged_arange,
    utf8_bytes,
)
from shopvoice.llm.tokens import Vocabulary

_CHUNKS_SCHEMA = "doc_id long, doc_tokens long, start long, draw long, ids binary"
_PIECES_SCHEMA = "doc_id long, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 1024,
    *,
    max_padding: float = 0.01,
    chunks_per_pool: int = 4096,
) -> DataFrame:
    """Tokenise and pack documents into windows of at most ``capacity`` tokens, returning one row per piece.

    A piece is a slice of ``length`` token ids from position ``start`` of a document with ``doc_tokens`` tokens,
    including the end token. It is placed at ``offset`` in window ``sequence_id``, and ``ids`` stores it as
    little-endian 32-bit integers. Window ids are unique but not consecutive.

    Documents are split into full windows and a remainder. These chunks are hash-partitioned into pools of up to
    about ``chunks_per_pool``, regardless of source or length, and each pool is packed by :func:`fit`.
    Texts are tokenised once, and only token ids are shuffled. The result is deterministic across task retries.

    A null or empty text yields only the end token. Duplicate rows and rows with a null ``doc_id`` are packed like
    any other, and an empty input returns no rows. Other columns are not read. Each text is tokenised in one pass,
    so memory use is proportional to its length.
    """
    if capacity < 1 or not 0 <= max_padding < 1:
        raise ValueError(
            "a window holds at least one token, and padding is a share below 1"
        )
    texts = docs.select(col("doc_id").cast("long"), utf8_bytes("text").alias("text"))
    # Tokens are almost never shorter than a byte, so this is an approximate upper bound on the chunk count.
    estimated_chunks = texts.agg(F.sum(1 + F.length("text") / capacity)).first()[0] or 1
    num_pools = math.ceil(round(estimated_chunks) / chunks_per_pool)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen_counts: Counter = Counter()
        for batch in batches:
            for row_slice, token_ids, offsets in vocabulary.encode(batch["text"]):
                yield _build_chunk_batch(
                    batch["doc_id"][row_slice],
                    token_ids,
                    offsets,
                    capacity,
                    seen_counts,
                )

    def pack_group(key: tuple[pa.Scalar, ...], chunks: pa.Table) -> pa.Table:
        return _pack_pool(
            key[0].as_py(), chunks, vocabulary.dtype, capacity, max_padding
        )

    pool_id = pmod(xxhash64("doc_id", "start", "draw"), lit(num_pools))
    return (
        texts.mapInArrow(tokenize_and_chunk, _CHUNKS_SCHEMA)
        .withColumn("pool", pool_id)
        .groupBy("pool")
        .applyInArrow(pack_group, _PIECES_SCHEMA)
    )


def build_training_windows(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per window of :func:`pack_documents`, with its padded ``input_ids`` and ``piece_lengths``."""

    def unpack_ids(packed: pa.Array) -> pa.Array:
        data, offsets = flatten_binary_array(packed)
        return pa.ListArray.from_arrays(offsets // 4, data.view("<i4"))

    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    windows = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    concatenated = windows.withColumn(
        "ids", aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    )
    padding = array_repeat(lit(pad_id), (capacity - F.length("ids") / 4).cast("int"))
    input_ids = concat(arrow_udf(unpack_ids, "array<int>")("ids"), padding)
    return concatenated.select(
        "sequence_id",
        input_ids.alias("input_ids"),
        col("parts.length").alias("piece_lengths"),
    )


def difference(lengths: Sequence[int], num_windows: int) -> list[tuple[int, list[int]]]:
    """Partition the lengths into at most ``num_windows`` balanced windows, returned as (load, indices) pairs.

    Each length starts as its own partial partition. The two with the largest spread between maximum and minimum
    load are merged, pairing the heaviest windows with the lightest, until one remains. Empty windows are not
    stored, so a merge only combines pairs in which both windows are non-empty.
    """
    partials = [
        (-length, index, length, [(length, [index])])
        for index, length in enumerate(lengths)
    ]
    heapq.heapify(partials)
    while len(partials) > 1:
        _, tiebreaker, max_load, windows = heapq.heappop(partials)
        _, _, other_max_load, other_windows = heapq.heappop(partials)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        num_pairs = len(windows) + len(other_windows) - num_windows
        left, right = (
            [heapq.heappop(heap) for _ in range(num_pairs)]
            for heap in (windows, other_windows)
        )
        merged = [
            (a[0] + b[0], a[1] + b[1])
            for a, b in zip(left, reversed(right), strict=True)
        ]
        for window in merged + other_windows:
            heapq.heappush(windows, window)
        max_load = max(max_load, other_max_load, *(load for load, _ in merged))
        min_load = windows[0][0] if len(windows) == num_windows else 0
        heapq.heappush(partials, (min_load - max_load, tiebreaker, max_load, windows))
    return partials[0][3] if partials else []


def fit(
    lengths: Sequence[int], capacity: int, max_windows: int
) -> list[list[int]] | None:
    """Bin-pack the lengths and return each window's indices, or ``None`` if differencing exceeds ``max_windows``.

    Starts from the fewest windows that could hold the total, and retries with more while any exceeds ``capacity``.
    """
    num_windows = math.ceil(sum(lengths) / capacity)
    while num_windows <= max_windows:
        windows = difference(lengths, num_windows)
        overflow = sum(max(0, load - capacity) for load, _ in windows)
        if not overflow:
            return [indices for _, indices in windows]
        num_windows += math.ceil(overflow / capacity)
    return None


def _split_lengths(
    lengths: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each length into parts no longer than its limit, and return each part's parent index, start and length."""
    counts = -(-lengths // limits)
    parent_indices = np.repeat(np.arange(len(lengths)), counts)
    starts = ragged_arange(counts) * limits[parent_indices]
    return (
        parent_indices,
        starts,
        np.minimum(limits[parent_indices], lengths[parent_indices] - starts),
    )


def _build_chunk_batch(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
    seen_counts: Counter,
) -> pa.RecordBatch:
    """Build a ``_CHUNKS_SCHEMA`` batch. ``draw`` is a salt that spreads rows with the same id across pools."""
    salts = []
    for doc_id, start, stop in zip(
        doc_ids.to_pylist(), offsets[:-1], offsets[1:], strict=True
    ):
        checksum = zlib.crc32(token_ids[start:stop])
        salts.append(seen_counts[doc_id, checksum] << 32 | checksum)
        seen_counts[doc_id, checksum] += 1
    lengths = np.diff(offsets)
    doc_indices, starts, _ = _split_lengths(lengths, np.full(len(lengths), capacity))
    chunks = build_binary_array(
        token_ids, np.append(offsets[doc_indices] + starts, len(token_ids))
    )
    columns = [
        doc_ids.take(doc_indices),
        lengths[doc_indices],
        starts,
        np.array(salts)[doc_indices],
        chunks,
    ]
    return pa.record_batch(columns, ["doc_id", "doc_tokens", "start", "draw", "ids"])


def _pack_pool(
    pool_id: int, chunks: pa.Table, dtype: np.dtype, capacity: int, max_padding: float
) -> pa.Table:
    """Pack one pool into ``_PIECES_SCHEMA`` rows, halving the remainders' split size until padding is acceptable."""
    chunks = chunks.sort_by(
        [(name, "ascending") for name in ("draw", "doc_id", "start")]
    )
    data, offsets = flatten_binary_array(chunks["ids"].combine_chunks())
    token_ids = data.view(dtype)
    offsets = offsets // dtype.itemsize
    chunk_sizes = np.diff(offsets)
    is_full = chunk_sizes == capacity
    min_windows = math.ceil(len(token_ids) / capacity)
    max_windows = max(
        min_windows + 1, int(len(token_ids) / capacity / (1 - max_padding))
    ) - int(is_full.sum())

    split_size, windows = 2 * capacity, None
    while windows is None:
        split_size //= 2
        chunk_indices, starts, lengths = _split_lengths(
            chunk_sizes, np.where(is_full, capacity, split_size)
        )
        remainder_indices = np.flatnonzero(~is_full[chunk_indices])
        windows = fit(lengths[remainder_indices].tolist(), capacity, max_windows)

    window_pieces = [
        *np.flatnonzero(is_full[chunk_indices])[:, None],
        *(remainder_indices[sorted(window)] for window in windows),
    ]
    order = np.concatenate(window_pieces)
    counts = np.array([len(window) for window in window_pieces])
    pool_offsets = np.cumsum(lengths[order]) - lengths[order]
    pieces = build_binary_array(
        token_ids.astype("<u4"),
        np.append(offsets[chunk_indices] + starts, len(token_ids)),
    )
    source_chunks = chunks.select(["doc_id", "doc_tokens", "start"]).take(
        chunk_indices[order]
    )
    return pa.table(
        {
            "doc_id": source_chunks["doc_id"],
            "doc_tokens": source_chunks["doc_tokens"],
            "start": source_chunks["start"].to_numpy() + starts[order],
            "length": lengths[order],
            "sequence_id": (pool_id << 32)
            + np.repeat(np.arange(len(window_pieces)), counts),
            "offset": pool_offsets
            - np.repeat(pool_offsets[np.cumsum(counts) - counts], counts),
            "ids": pieces.take(order),
        }
    )
