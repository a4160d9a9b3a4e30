"""Near-duplicate detection with SimHash (Charikar, 2002) and covering locality-sensitive hashing (Pagh, 2016)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from shopvoice.functions.expressions import ColumnOrName
from shopvoice.llm.components import find_connected_components
from shopvoice.llm.frames import (
    SkewSalter,
    alias_passthrough_columns,
    long_array_literal,
    restore_passthrough_columns,
    get_shuffle_partitions,
)
from shopvoice.llm.texts import utf8_bytes
from shopvoice.operators.joins import match, union_by_name
from shopvoice.sources.scratch import IntermediateScope, materialize, staging

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
MAX_BUCKET_SIZE = 1 << 16
_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    A-Z are lower-cased, words are split on ASCII whitespace, and every occurrence of a shingle counts. Text
    shorter than ``shingle_words`` forms a single shingle, and text that is null or has no words hashes to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return arrow_udf(compute_fingerprints, "long")(utf8_bytes(text))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its near-duplicate group.

    Groups are the connected components formed by linking fingerprints within Hamming distance ``max_distance``.
    There are no false negatives; see :func:`build_fingerprint_edges`. Text is read once and never shuffled.

    Text with no words has fingerprint 0 and is grouped like any other. Duplicate rows are preserved. A row with
    a null id gets its group's ``component_id``, which is null only if every member's id is null. Empty input
    returns no rows, and other columns are not read. Each task must fit the word list of its longest text in memory.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    groups = _group_fingerprints(
        fingerprints, F.min("doc_id"), max_distance, max_bucket_size
    )
    members = SkewSalter(groups, "fingerprint").attach(
        fingerprints, groups.drop("rows"), xxhash64("doc_id")
    )
    return members.select("doc_id", "fingerprint", col("first").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep the row with the smallest id, with all its columns, from each :func:`find_near_duplicate_groups` group.

    Null ids sort last, ties on id are broken by a hash of the text, and exact duplicates are reduced to one row.
    The keys to drop are materialized first, so Spark shuffles the text only if they are too large to broadcast.
    """
    row_key = struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64(utf8_bytes("text")).alias("content"),
    )
    fingerprints = materialize(
        docs.select(
            row_key.alias("identity"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    groups = _group_fingerprints(
        fingerprints, F.min("identity"), max_distance, max_bucket_size
    )
    representatives = groups.filter("is_root").select(
        col("first").alias("identity"), lit(True).alias("stays")
    )
    key_counts = (
        fingerprints.groupBy("identity")
        .count()
        .join(representatives, "identity", "left")
    )
    duplicate_keys = materialize(
        key_counts.filter(col("stays").isNull() | (col("count") > 1)).drop("count")
    )
    keyed = alias_passthrough_columns(docs, identity=row_key)
    deduplicated = keyed.join(
        materialize(duplicate_keys.filter("stays")), "identity", "semi"
    ).dropDuplicates(["identity"])
    return restore_passthrough_columns(
        keyed.join(duplicate_keys, "identity", "anti").unionByName(deduplicated)
    )


def build_covering_masks(max_distance: int, fixed_mask: int = 0) -> list[int]:
    """Build masks such that any ``max_distance`` bits outside ``fixed_mask`` are all excluded by at least one mask.

    Each free bit is assigned a non-zero vector of ``max_distance + 1`` bits, and mask ``v`` keeps the bits whose
    vector has an odd dot product with ``v``. The vectors of the differing bits are too few to span the space, so some
    non-zero ``v`` is orthogonal to all of them. Each mask keeps about half the free bits and all of ``fixed_mask``.
    """
    vectors = range(1, 2 ** (max_distance + 1))
    free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
    bit_vectors = [(bit, vectors[i % len(vectors)]) for i, bit in enumerate(free_bits)]
    return sorted(
        {
            fixed_mask
            | sum(((vector & v).bit_count() & 1) << bit for bit, vector in bit_vectors)
            for v in vectors
        }
    )


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    max_bucket_size: int,
    stage: IntermediateScope,
) -> DataFrame:
    """Build edges (``high``, ``low``) with the same connected components as all pairs within ``max_distance``.

    Fingerprints that are equal under a covering mask share a bucket, which yields at most one edge per member.
    A bucket larger than ``max_bucket_size`` is never collected; it is split with new covering masks over its free
    bits. The number of free bits halves each round, and 16 free bits allow at most ``MAX_BUCKET_SIZE`` members.
    """
    # Repartition explicitly: Spark sizes tasks by input size, but each fingerprint explodes into one row per mask.
    num_partitions = get_shuffle_partitions(distinct_fingerprints)
    edges = []
    members = distinct_fingerprints.select(
        "fingerprint",
        long_array_literal(_to_signed_int64(build_covering_masks(max_distance))).alias(
            "masks"
        ),
    )
    while True:
        exploded = members.repartition(num_partitions, "fingerprint").select(
            "fingerprint", explode("masks").alias("mask")
        )
        bucketed = exploded.withColumn(
            "key", col("fingerprint").bitwiseAND(col("mask"))
        )
        # A bucket with at most max_distance free bits is small regardless of the limit, and covering cannot split it.
        is_splittable = 64 - bit_count("mask") > max_distance
        bucket_sizes = bucketed.groupBy("mask", "key").count()
        oversized_buckets = stage.keep(
            bucket_sizes.filter((col("count") > max_bucket_size) & is_splittable).drop(
                "count"
            )
        )
        edges.append(
            _build_bucket_edges(
                match(bucketed, oversized_buckets, ["mask", "key"], "anti"),
                max_distance,
            )
        )
        masks = [
            row.mask for row in oversized_buckets.select("mask").distinct().collect()
        ]
        if not masks:
            return union_by_name(*edges)
        refined_masks = pa.table(
            {
                "mask": masks,
                "masks": [
                    _to_signed_int64(build_covering_masks(max_distance, mask))
                    for mask in masks
                ],
            }
        )
        members = stage.keep(
            match(bucketed, oversized_buckets, ["mask", "key"], "semi")
            .drop("key")
            .distinct()
        )
        members = members.join(
            broadcast(
                distinct_fingerprints.sparkSession.createDataFrame(refined_masks)
            ),
            "mask",
        )


def _group_fingerprints(
    fingerprints: DataFrame,
    representative_agg: Column,
    max_distance: int,
    max_bucket_size: int,
) -> DataFrame:
    """Return each ``fingerprint``'s row count (``rows``), component representative (``first``) and ``is_root`` flag.

    ``is_root`` is true for exactly one fingerprint per component.
    """
    if not 0 <= max_distance < 8:
        raise ValueError(
            "the distance is from 0 to 7 bits; the number of tables doubles with each"
        )
    with staging(fingerprints.sparkSession) as stage:
        distinct_fingerprints = stage.keep(
            fingerprints.groupBy("fingerprint").agg(
                count("*").alias("rows"), representative_agg.alias("first")
            )
        )
        root_edges = find_connected_components(
            build_fingerprint_edges(
                distinct_fingerprints, max_distance, max_bucket_size, stage
            )
        )
        with_roots = stage.keep(
            distinct_fingerprints.join(
                root_edges, col("fingerprint") == col("high"), "left"
            ).select(
                "fingerprint",
                "rows",
                "first",
                coalesce("low", "fingerprint").alias("root"),
            )
        )
        components = stage.keep(
            with_roots.groupBy("root").agg(
                F.min("first").alias("first"), count("*").alias("rows")
            )
        )
        labeled = SkewSalter(components, "root").attach(
            with_roots.drop("first"), components.drop("rows"), col("fingerprint")
        )
        is_root = col("fingerprint") == col("root")
        return materialize(
            labeled.select("fingerprint", "rows", "first", is_root.alias("is_root"))
        )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
        "little",
        signed=True,
    )


def _to_signed_int64(masks: list[int]) -> list[int]:
    return [(mask + (1 << 63)) % (1 << 64) - (1 << 63) for mask in masks]


def _build_bucket_edges(bucketed: DataFrame, max_distance: int) -> DataFrame:
    def find_roots(buckets: pa.Array) -> pa.Array:
        fingerprints = buckets.flatten().to_numpy()
        bucket_ids = buckets.value_parent_indices().to_numpy()
        offsets = buckets.offsets.to_numpy()
        return pa.ListArray.from_arrays(
            offsets - offsets[0],
            _find_component_roots(fingerprints, bucket_ids, max_distance),
        )

    buckets = bucketed.groupBy("mask", "key").agg(
        sort_array(collect_list("fingerprint")).alias("high")
    )
    with_roots = buckets.filter(size("high") > 1).withColumn(
        "low", arrow_udf(find_roots, "array<long>")("high")
    )
    return with_roots.select(inline(arrays_zip("high", "low"))).filter(
        col("high") != col("low")
    )


def _find_component_roots(
    fingerprints: np.ndarray, bucket_ids: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the smallest fingerprint connected to each one within its bucket. Buckets must be sorted ascending.

    The graph traversal is vectorized across buckets. In each iteration, every bucket visits one member it has
    already reached, or otherwise starts a new component from its smallest remaining member.
    """
    bits = fingerprints.view(np.uint64)
    roots = fingerprints.copy()
    active = np.arange(len(fingerprints))
    reached = np.zeros(len(fingerprints), bool)
    while len(active):
        bucket_starts = np.flatnonzero(np.diff(bucket_ids[active], prepend=-1))
        bucket_sizes = np.diff(bucket_starts, append=len(active))
        unreached = ~reached[active]
        selected = np.minimum.reduceat(
            np.arange(len(active)) + len(active) * unreached, bucket_starts
        ) % len(active)
        current = np.repeat(active[selected], bucket_sizes)
        is_neighbour = unreached & (
            np.bitwise_count(bits[active] ^ bits[current]) <= max_distance
        )
        roots[active[is_neighbour]], reached[active[is_neighbour]] = (
            roots[current[is_neighbour]],
            True,
        )
        has_unreached = np.logical_or.reduceat(unreached & ~is_neighbour, bucket_starts)
        active = active[np.repeat(has_unreached, bucket_sizes) & (active != current)]
    return roots
