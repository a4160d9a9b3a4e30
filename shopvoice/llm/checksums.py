"""Vectorized masked CRC-32C checksums for batches of messages."""

from collections.abc import Sequence

import numpy as np

from shopvoice.llm.texts import ragged_arange

# The reflected Castagnoli polynomial, and the constant that the TFRecord format adds to a rotated checksum.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8
_LANE_BYTES = 64


def masked_crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Return the masked CRC-32C of each message. Masking keeps the checksum robust for data with embedded CRCs."""
    crc = crc32c(messages)
    return ((crc >> 15) | (crc << 17)) + _MASK_DELTA


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Return the CRC-32C of each message. Messages must be at least four bytes long.

    A CRC is linear and ignores leading zeros, so messages are left-padded to a whole number of lanes, the CRCs
    of all lanes are computed in parallel, and each lane's CRC is then shifted over the bytes that follow it.
    """
    sizes = np.array([len(message) for message in messages], np.int64)
    lane_counts = -(-sizes // _LANE_BYTES)
    padded = bytearray().join(
        part
        for message in messages
        for part in (bytes(-len(message) % _LANE_BYTES), message)
    )
    data = np.frombuffer(padded, np.uint8)
    data[(np.cumsum(lane_counts) * _LANE_BYTES - sizes)[:, None] + np.arange(4)] ^= 0xFF

    crcs = np.zeros(lane_counts.sum(), "<u4")
    word_shift_table = _build_shift_table(4)
    for words in data.view("<u4").reshape(-1, _LANE_BYTES // 4).T:
        crcs = _shift_crc(word_shift_table, crcs ^ words)
    trailing_lanes = (
        np.repeat(lane_counts, lane_counts) - 1 - ragged_arange(lane_counts)
    )
    table = _build_shift_table(_LANE_BYTES)
    while trailing_lanes.any():
        crcs = np.where(trailing_lanes & 1, _shift_crc(table, crcs), crcs)
        trailing_lanes = trailing_lanes >> 1
        table = _shift_crc(table, table)
    return ~np.bitwise_xor.reduceat(crcs, np.cumsum(lane_counts) - lane_counts)


def _build_shift_table(num_zero_bytes: int) -> np.ndarray:
    """Build a lookup table, indexed by register byte and value, that advances a CRC over ``num_zero_bytes`` zero bytes."""
    table = np.arange(256, dtype=np.uint32) << np.array(
        [[0], [8], [16], [24]], np.uint32
    )
    for _ in range(8 * num_zero_bytes):
        table = (table >> 1) ^ ((table & 1) * _POLYNOMIAL)
    return table


def _shift_crc(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    first, second, third, fourth = (
        table[byte].take((crcs >> 8 * byte) & 0xFF) for byte in range(4)
    )
    return first ^ second ^ third ^ fourth
