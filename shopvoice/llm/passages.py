"""Split texts into passages and extract a feature vector for each passage."""

import numpy as np

from shopvoice.llm.texts import ragged_arange, splitmix64

MAX_PASSAGE_BYTES = 512
_NUM_BYTE_CLASSES = 129
_NUM_WORD_BUCKETS = 128
NUM_FEATURES = _NUM_BYTE_CLASSES + _NUM_WORD_BUCKETS + 4

_NORMALIZED_BYTES = np.frombuffer(
    bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b"     ")),
    np.uint8,
)
_BYTE_PAIR_HASHES = splitmix64(np.arange(1 << 16, dtype=np.uint64)).astype(
    np.uint32
) * (np.arange(1 << 16) >> 8 != 0x20)


def compute_passage_bounds(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage count per text and the byte offsets of all passages.

    Each text is split evenly into passages of at most ``MAX_PASSAGE_BYTES``. An empty text yields one empty passage.
    """
    lengths = np.diff(offsets)
    counts = np.maximum(1, -(-lengths // MAX_PASSAGE_BYTES))
    text_indices = np.repeat(np.arange(len(counts)), counts)
    return counts, np.append(
        offsets[text_indices]
        + ragged_arange(counts) * lengths[text_indices] // counts[text_indices],
        offsets[-1],
    )


def extract_passage_features(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage count per text and ``NUM_FEATURES`` values between 0 and 1 for each passage.

    The features are byte frequencies (one per ASCII character, one for all other bytes), hashed word frequencies,
    the rates of repeated words, repeated bigrams and consecutive duplicate words, and the passage length.
    Frequencies are square-root scaled.
    """
    counts, bounds = compute_passage_bounds(offsets)
    sizes = np.diff(bounds)
    num_passages = len(sizes)
    byte_to_passage = np.repeat(np.arange(num_passages), sizes)
    word_starts, word_hashes = _hash_words(data, offsets)
    word_to_passage = byte_to_passage[word_starts]
    word_counts = np.maximum(1, np.bincount(word_to_passage, minlength=num_passages))[
        :, None
    ]

    def build_histograms(
        passage_ids: np.ndarray, values: np.ndarray, num_bins: int
    ) -> np.ndarray:
        return np.bincount(
            passage_ids * num_bins + values, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)

    def count_duplicates(passage_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        keys = np.sort(passage_ids << 32 | values)
        return np.bincount(
            keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=num_passages
        )

    same_passage = word_to_passage[1:] == word_to_passage[:-1]
    bigram_to_passage = word_to_passage[1:][same_passage]
    left = word_hashes[:-1][same_passage]
    right = word_hashes[1:][same_passage]
    consecutive_duplicates = np.bincount(
        bigram_to_passage[left == right], minlength=num_passages
    )
    features = [
        np.sqrt(
            build_histograms(byte_to_passage, np.minimum(data, 128), _NUM_BYTE_CLASSES)
            / np.maximum(1, sizes)[:, None]
        ),
        np.sqrt(
            build_histograms(
                word_to_passage, word_hashes % _NUM_WORD_BUCKETS, _NUM_WORD_BUCKETS
            )
            / np.maximum(word_counts, 64)
        ),
        np.column_stack(
            [
                count_duplicates(word_to_passage, word_hashes),
                count_duplicates(bigram_to_passage, left * 0x9E3779B1 + right),
                consecutive_duplicates,
            ]
        )
        / word_counts,
        sizes[:, None] / MAX_PASSAGE_BYTES,
    ]
    return counts, np.hstack(features)


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start offset and its ASCII case-insensitive hash."""
    normalized = _NORMALIZED_BYTES[data]
    non_empty = np.diff(offsets) > 0
    prev_bytes = np.roll(normalized, 1)
    next_bytes = np.roll(normalized, -1)
    prev_bytes[offsets[:-1][non_empty]] = next_bytes[offsets[1:][non_empty] - 1] = 0x20
    starts = np.flatnonzero((normalized != 0x20) & (prev_bytes == 0x20))
    return starts, np.add.reduceat(
        _BYTE_PAIR_HASHES[normalized.astype(np.uint16) << 8 | next_bytes],
        starts,
        dtype=np.uint32,
    )
