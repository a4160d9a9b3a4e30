"""Test token IDs, packed windows and binary records against whole-text tokenization, using synthetic texts."""

import struct
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from tokenizers import Tokenizer, pre_tokenizers

from shopvoice.llm import queries, tokens
from shopvoice.llm.checksums import crc32c
from shopvoice.llm.packing import (
    difference,
    fit,
    pack_documents,
    build_training_windows,
)
from shopvoice.llm.records import read_index, read_records, read_shuffled, write_records
from shopvoice.llm.texts import flatten_binary_array
from shopvoice.llm.tokens import Vocabulary, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_edge_case_rows
from tests.support import to_multiset

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"


@cache
def tokenizer(path):
    return Tokenizer.from_file(path)


def reference_token_ids(text, tokenizer_name, eos_id):
    return [
        *tokenizer(resolve_tokenizer_path(tokenizer_name))
        .encode(text or "", add_special_tokens=False)
        .ids,
        eos_id,
    ]


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def encode_locally(vocabulary, texts):
    batches = vocabulary.encode(
        pa.array([(text or "").encode() for text in texts], pa.binary())
    )
    return [
        row.tolist()
        for _, ids, offsets in batches
        for row in np.split(ids, offsets[1:-1])
    ]


def bitwise_crc32c(message):
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def validate_and_group_windows(pieces, capacity):
    """Group pieces by window in offset order, asserting that they are contiguous and within capacity."""
    windows = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in windows[piece.sequence_id]
        )
        assert piece.length > 0 and piece.offset + piece.length <= capacity
        windows[piece.sequence_id].append(piece)
    return windows


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_per_word_encoding_matches_whole_text_encoding(spark, name, monkeypatch):
    monkeypatch.setattr(tokens, "_PORTION_BYTES", 500)
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 100)
    rng = Random(3)
    symbols = [
        *"   \n\t'saB1.|\u00c9\u00b5\u0301\u00a0\u0085\u2003\u3000\u1680\u4e2d\u0436",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(symbols, k=rng.randint(0, 30))) for _ in range(3000)),
    ]
    assert encode_locally(
        Vocabulary(spark, resolve_tokenizer_path(name), 7), texts
    ) == [reference_token_ids(text, name, 7) for text in texts]


def test_encodes_whole_texts_when_tokenizer_does_not_split_on_spaces(spark, tmp_path):
    custom_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_LEVEL))
    custom_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.FixedLength(5), custom_tokenizer.pre_tokenizer]
    )
    custom_tokenizer.save(str(tmp_path / "other.json"))
    text = "these words are cut every five characters"
    actual = encode_locally(
        Vocabulary(spark, str(tmp_path / "other.json"), 1 << 20), [text]
    )
    assert actual == [[*custom_tokenizer.encode(text).ids, 1 << 20]]


def test_differencing_balances_window_loads():
    assert sorted(load for load, _ in difference([8, 7, 6, 5, 4], 2)) == [14, 16]
    assert sorted(load for load, _ in difference([8, 7, 6, 5, 4], 3)) == [8, 11, 11]
    assert difference([], 3) == []


@pytest.mark.parametrize("count", [1, 2, 5, 40])
def test_differencing_matches_reference_karmarkar_karp(count):
    lengths = Random(count).sample(range(1, 10**9), 150)
    partials = [[0] * (count - 1) + [length] for length in lengths]
    while len(partials) > 1:
        *partials, left, right = sorted(
            partials, key=lambda loads: loads[-1] - loads[0]
        )
        partials.append(sorted(map(sum, zip(left, reversed(right)))))
    windows = difference(lengths, count)
    assert (
        sorted(sum(lengths[i] for i in positions) for _, positions in windows)
        == partials[0]
    )
    assert sorted(i for _, positions in windows for i in positions) == list(range(150))


def test_fit_increases_window_count_until_no_window_overflows():
    assert len(fit([6, 6, 6, 6, 6], 10, max_windows=5)) == 5
    assert fit([6, 6, 6, 6, 6], 10, max_windows=4) is None


def test_packs_each_token_of_edge_case_rows_exactly_once(spark):
    rows = make_edge_case_rows()
    vocabulary = Vocabulary(spark, resolve_tokenizer_path(BYTE_LEVEL), 0)
    packed_df = pack_documents(
        documents(spark, rows), vocabulary, 128, chunks_per_pool=700
    )
    pieces = packed_df.collect()
    actual = (
        (p.doc_id, p.doc_tokens, p.start + i, token)
        for p in pieces
        for i, token in enumerate(unpack_token_ids(p.ids))
    )
    encoded = [
        (doc_id, reference_token_ids(text, BYTE_LEVEL, 0)) for doc_id, text, _ in rows
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, len(ids), i, token)
        for doc_id, ids in encoded
        for i, token in enumerate(ids)
    )

    windows = validate_and_group_windows(pieces, 128)
    assert sum(piece.length for piece in pieces) > 0.98 * 128 * len(windows)
    for window in build_training_windows(packed_df, 128, pad_id=-1).collect():
        ids = [
            token
            for piece in windows[window.sequence_id]
            for token in unpack_token_ids(piece.ids)
        ]
        assert window.input_ids == ids + [-1] * (128 - len(ids)) and sum(
            window.piece_lengths
        ) == len(ids)
    assert pack_documents(documents(spark, []), vocabulary).collect() == []


def test_packing_splits_chunks_to_fill_windows_and_spreads_duplicates_across_pools(
    spark,
):
    docs_df = documents(spark, [(1, "a" + " a" * 598, "s")] * 600)
    pieces = pack_documents(
        docs_df,
        Vocabulary(spark, resolve_tokenizer_path(BYTE_LEVEL), 0),
        chunks_per_pool=500,
    ).collect()
    assert 600 * 600 > 0.98 * 1024 * len(validate_and_group_windows(pieces, 1024))
    assert len({piece.sequence_id >> 32 for piece in pieces}) == 3


def test_crc32c_matches_bitwise_reference():
    messages = [
        b"123456789",
        *(Random(size).randbytes(size) for size in (4, 5, 63, 64, 65, 128, 1000, 4097)),
    ]
    assert crc32c(messages).tolist() == list(map(bitwise_crc32c, messages))
    assert crc32c(messages)[0] == 0xE3069283


class FailFirstAttempt(Vocabulary):
    """Vocabulary that fails the first attempt of every task after a partial write."""

    def encode(self, texts):
        yield from Vocabulary.encode(self, texts)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")


def test_records_round_trip_in_order_and_by_index_after_task_retries(spark, tmp_path):
    rows = make_edge_case_rows()
    output_dir = str(tmp_path / "token records")
    write_records(
        documents(spark, rows),
        FailFirstAttempt(spark, resolve_tokenizer_path(WORD_LEVEL), 2),
        output_dir,
        files=4,
    )
    expected, start = [], 0
    for doc_id, text, _ in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, (row[1] or "").encode())
    ):
        ids = reference_token_ids(text, WORD_LEVEL, 2)
        expected.append((doc_id, start, len(ids), struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    assert to_multiset(read_records(spark, output_dir)) == to_multiset(expected)
    shuffled_rows, same_seed_rows, other_seed_rows = (
        list(map(tuple, read_shuffled(spark, output_dir, seed).collect()))
        for seed in (1, 1, 2)
    )
    assert (
        shuffled_rows == same_seed_rows != other_seed_rows
        and shuffled_rows != expected
        and to_multiset(shuffled_rows) == to_multiset(expected)
    )

    entry = read_index(spark, output_dir).orderBy("start").collect()[5]
    frame = Path(output_dir, f"part-{entry.part:05}.records").read_bytes()[
        entry.offset :
    ][: entry.size]
    assert struct.unpack_from("<Q", frame) == (entry.size - 16,)
    for message, stored_crc in ((frame[:8], frame[8:12]), (frame[12:-4], frame[-4:])):
        crc = bitwise_crc32c(message)
        assert (
            int.from_bytes(stored_crc, "little")
            == ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32
        )
    with pytest.raises(FileExistsError):
        write_records(
            documents(spark, rows),
            Vocabulary(spark, resolve_tokenizer_path(WORD_LEVEL), 2),
            output_dir,
        )


@pytest.mark.parametrize(
    "damage", [lambda data: data[:-3], lambda data: data[:25] + b"\xff" + data[26:]]
)
def test_rejects_corrupt_records(spark, tmp_path, damage):
    docs_df = documents(spark, [(1, "some words to store", "s")])
    write_records(
        docs_df,
        Vocabulary(spark, resolve_tokenizer_path(WORD_LEVEL), 2),
        str(tmp_path),
        files=1,
    )
    (records_path,) = tmp_path.glob("*.records")
    records_path.write_bytes(damage(records_path.read_bytes()))
    with pytest.raises(PySparkException, match="CorruptRecord"):
        read_records(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    write_records(
        documents(spark, []),
        Vocabulary(spark, resolve_tokenizer_path(WORD_LEVEL), 2),
        str(tmp_path),
    )
    assert (
        read_records(spark, str(tmp_path)).collect()
        == read_shuffled(spark, str(tmp_path), 1).collect()
        == []
    )


def test_sample_document_checksums_match_reference_tokenizer(spark, sample_dirs):
    data_dir = str(sample_dirs / "sf0.001")
    texts = dict(queries.documents(spark, data_dir).select("doc_id", "text").collect())

    def checksum(ids):
        return zlib.crc32(np.array(ids, "<u4"))

    start = 0
    for row, doc_id in zip(
        sorted(queries.token_records(spark, data_dir).collect()),
        sorted(texts),
        strict=True,
    ):
        ids = reference_token_ids(texts[doc_id], WORD_LEVEL, 2)
        assert tuple(row) == (doc_id, start, len(ids), checksum(ids))
        start += len(ids)
    encoded = {
        doc_id: reference_token_ids(text, BYTE_LEVEL, 0)
        for doc_id, text in texts.items()
    }
    pieces = queries.packed_windows(spark, data_dir).collect()
    assert all(
        p.ids_crc32 == checksum(encoded[p.doc_id][p.start : p.start + p.length])
        for p in pieces
    )
    total_tokens = sum(map(len, encoded.values()))
    assert (
        sum(p.length for p in pieces)
        == total_tokens
        > 0.98 * 1024 * len(validate_and_group_windows(pieces, 1024))
    )


def test_ids_are_unchanged_when_the_word_cache_overflows(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 3)
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path("byte_bpe_50k.json")
    )
    encoder = tokens._CachingEncoder(reference_tokenizer.to_str(), 0, np.dtype("<u2"))
    for text in [
        "one two three four five",
        "",
        "five six two",
        "x" * 100 + " two",
        "one two three four five",
    ]:
        ids, _ = encoder.encode(*flatten_binary_array(pa.array([text.encode()])))
        assert ids.tolist() == [
            *reference_tokenizer.encode(text, add_special_tokens=False).ids,
            0,
        ]
