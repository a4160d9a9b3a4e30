"""Document fingerprints by locally consistent parsing (Mehlhorn, Sundar and Uhrig, 1997).

A text's bytes are merged into phrases, level by level, until a single phrase remains. Each boundary depends
only on a few neighbouring phrases, and each phrase hash only on the phrase's children. Identical passages
therefore produce the same phrases regardless of their offset, except for a few at their edges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    arrow_udf,
    col,
    lit,
    regexp_extract_all,
    sort_array,
    try_divide,
    when,
)

from shopvoice.functions.expressions import ColumnOrName, as_column, let
from shopvoice.llm.texts import ragged_arange, iter_text_batches, splitmix64, utf8_bytes

SKETCH_SIZE = 64
MIN_PHRASE_BYTES = 8
_PORTION_BYTES = 128 << 10
# Four rounds reduce 64-bit hashes to six colours, which limits a phrase to at most 12 children.
_COIN_TOSS_ROUNDS = 4
_BYTE_HASHES = splitmix64(np.arange(256, dtype=np.uint64))
_POSITION_MULTIPLIERS = splitmix64(np.arange(256, 272, dtype=np.uint64)) | 1


def fingerprint(
    text: ColumnOrName, size: int = SKETCH_SIZE, min_bytes: int = MIN_PHRASE_BYTES
) -> Column:
    """Return a bottom-k sketch of a text: its ``size`` smallest phrase hashes, as eight hex digits each.

    All levels are included, from phrases of ``min_bytes`` up to the whole text. Identical texts have identical
    fingerprints, and a null or empty text has an empty one. Compare fingerprints with :func:`estimate_similarity`.

    The sketch size is bounded, so it rarely samples a short passage within a long text. To find short passages
    shared by long texts, use :func:`compute_phrase_signatures` with ``min_bytes`` at about a tenth of the passage
    length: the passage's edges are parsed differently in each text, so only its shorter phrases match.
    """

    def sketch(texts: pa.Array) -> pa.Array:
        batches = (
            _compute_sketches(data, offsets, size, min_bytes)
            for _, data, offsets in iter_text_batches(texts, _PORTION_BYTES)
        )
        return pa.array([digest for batch in batches for digest in batch], pa.string())

    return arrow_udf(sketch, "string")(utf8_bytes(text))


def estimate_similarity(
    left: ColumnOrName, right: ColumnOrName, size: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints.

    Returns 1 for identical fingerprints, including empty ones, and null if either is null.
    """

    def estimate_jaccard(pair: Column) -> Column:
        sample = F.slice(sort_array(array_union(pair[0], pair[1])), 1, size)
        common = array_intersect(pair[0], pair[1])
        return let(
            sample,
            lambda names: try_divide(
                F.size(array_intersect(names, common)), F.size(names)
            ),
        )

    hash_arrays = array(
        *(regexp_extract_all(as_column(side), lit(".{8}"), 0) for side in (left, right))
    )
    return when(as_column(left) == as_column(right), 1.0).otherwise(
        let(hash_arrays, estimate_jaccard)
    )


def compute_phrase_signatures(docs: DataFrame, min_bytes: int = 64) -> DataFrame:
    """Return one row per phrase of at least ``min_bytes``.

    The output columns are ``doc_id``, ``level``, ``start`` and ``length`` (both in bytes), and ``signature``.
    Group by ``signature`` to locate passages shared between documents.

    Null, empty and shorter texts produce no rows, as does an empty input. Duplicate rows and rows with a null id
    are parsed normally. Only ``doc_id`` and ``text`` are read. Each text is parsed in full, so memory use is
    proportional to its length.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in iter_text_batches(batch["text"], _PORTION_BYTES):
                for level, starts, lengths, hashes in iter_phrases(
                    data, offsets, min_bytes
                ):
                    doc_indices = np.searchsorted(offsets, starts, "right") - 1
                    doc_ids = batch["doc_id"][rows].take(doc_indices)
                    levels = np.full(len(doc_indices), level, np.int32)
                    columns = [
                        doc_ids,
                        levels,
                        starts - offsets[doc_indices],
                        lengths,
                        hashes.view(np.int64),
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "level", "start", "length", "signature"]
                    )

    texts_df = docs.select(col("doc_id").cast("long"), utf8_bytes("text").alias("text"))
    return texts_df.mapInArrow(
        parse_batches, "doc_id long, level int, start long, length long, signature long"
    )


def iter_phrases(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int, short_texts: bool = False
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each level with the starts, lengths and hashes of its new phrases of at least ``min_bytes``.

    Odd levels merge runs of equal hashes so that neighbours differ; even levels choose boundaries by deterministic
    coin tossing. With ``short_texts``, whole-text phrases are yielded again at the end, regardless of length.
    """
    hashes = _BYTE_HASHES[data]
    starts = np.arange(len(data))
    is_text_start = np.zeros(len(data), bool)
    is_text_start[offsets[:-1][np.diff(offsets) > 0]] = True
    level = 0
    while not is_text_start.all():
        level += 1
        boundaries, child_counts, hashes = (
            _merge_runs if level % 2 else _merge_blocks
        )(hashes, is_text_start)
        starts = starts[boundaries]
        is_text_start = is_text_start[boundaries]
        lengths = np.diff(starts, append=len(data))
        new_indices = np.flatnonzero((child_counts > 1) & (lengths >= min_bytes))
        yield level, starts[new_indices], lengths[new_indices], hashes[new_indices]
    if short_texts:
        yield level, starts, np.diff(starts, append=len(data)), hashes


def _merge_runs(
    names: np.ndarray, first: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(first | (names != np.roll(names, 1)))
    run_lengths = np.diff(boundaries, append=len(names))
    merged = names[boundaries]
    run_indices = np.flatnonzero(run_lengths > 1)
    merged[run_indices] = splitmix64(
        merged[run_indices] + run_lengths[run_indices].astype(np.uint64)
    )
    return boundaries, run_lengths, merged


def _merge_blocks(
    names: np.ndarray, first: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge phrases into blocks that start at local colour maxima, avoiding single-phrase blocks at a text's edge."""
    colours = names
    for _ in range(_COIN_TOSS_ROUNDS):
        colours = _reduce_colours(colours, first)
    is_local_max = (colours > np.roll(colours, 1)) & (colours > np.roll(colours, -1))
    boundaries = np.flatnonzero(
        first | (is_local_max & ~np.roll(first, 1) & ~np.roll(first, -1))
    )
    block_sizes = np.diff(boundaries, append=len(names))
    merged = splitmix64(
        np.add.reduceat(
            names * _POSITION_MULTIPLIERS[ragged_arange(block_sizes) & 15], boundaries
        )
    )
    return boundaries, block_sizes, np.where(block_sizes > 1, merged, names[boundaries])


def _reduce_colours(colours: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Apply one round of deterministic coin tossing (Cole and Vishkin, 1986).

    The new colour encodes the index and value of the lowest bit that differs from the left neighbour. It needs
    fewer bits, and neighbours with distinct colours remain distinct.
    """
    diff_bits = (colours ^ np.roll(colours, 1)) | first
    lowest_bit = diff_bits & (~diff_bits + 1)
    return 2 * np.bitwise_count(lowest_bit - 1) + ((colours & lowest_bit) != 0)


def _compute_sketches(
    data: np.ndarray, offsets: np.ndarray, size: int, min_bytes: int
) -> list[str]:
    keys = [
        (np.searchsorted(offsets, starts, "right") - 1).astype(np.uint64) << 32
        | hashes >> 32
        for _, starts, _, hashes in iter_phrases(
            data, offsets, min_bytes, short_texts=True
        )
    ]
    sorted_keys = np.sort(np.concatenate(keys))
    distinct_keys = np.delete(
        sorted_keys, np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    )
    bounds = np.searchsorted(
        distinct_keys, np.arange(len(offsets), dtype=np.uint64) << 32
    )
    hashes = distinct_keys.astype(">u4")
    return [
        hashes[start:stop][:size].tobytes().hex()
        for start, stop in zip(bounds[:-1], bounds[1:], strict=True)
    ]
