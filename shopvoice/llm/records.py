"""Store token ids as length-delimited binary records, with an offset index for random access.

Directory layout (all numbers are little-endian):

``part-N.records``  one frame per document, as in TFRecord files: the payload length (uint64), the masked
                    CRC-32C of that length, the payload, and its masked CRC-32C. A payload holds the document
                    id (int64), a not-null flag (one byte), the bytes per token id (one byte), and the token ids.
``part-N.index``    three int64 values per frame: its byte offset, its size, and its token offset in the file.
``manifest``        a Parquet table listing the files. It is committed last and is the source of truth for readers.
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from shopvoice.llm.checksums import masked_crc32c
from shopvoice.llm.texts import utf8_bytes
from shopvoice.llm.tokens import Vocabulary
from shopvoice.sources.files import Location

_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_PREFIX_BYTES = _LENGTH_BYTES + _CHECKSUM_BYTES
_HEADER_FORMAT = "<q?B"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_READ_BUFFER_BYTES = 4 << 20
_MANIFEST_SCHEMA = "part int, records long, tokens long"
_INDEX_SCHEMA = "part int, offset long, size long, start long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


class CorruptRecord(OSError):
    """Raised when a record file is truncated or fails checksum validation."""


def write_records(
    docs: DataFrame, vocabulary: Vocabulary, directory: str, files: int | None = None
) -> None:
    """Tokenise each ``text`` and write the token ids to a new ``directory``, sorted by ascending ``doc_id``.

    The input is range-partitioned by ``doc_id``; Spark picks the partition count unless ``files`` is given.
    Each task writes to unique temporary files and renames them on completion, and retries produce identical
    bytes, so the write tolerates executor loss. The directory must be accessible to PyArrow on every executor.

    Null or empty text is encoded as just the end token. Null ids sort first, and rows with duplicate ids are
    all written, ordered by text. Other columns are not read. Empty input produces an empty manifest. Each
    text is tokenised in one piece, so memory use is proportional to its length.
    """
    target = Location(docs.sparkSession, directory).absolute()
    if target.names():
        raise FileExistsError(f"{target.path} is not empty")
    target.make_folder()
    path = target.path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is not None:
            yield _write_part(
                path,
                TaskContext.get().partitionId(),
                chain([first_batch], batches),
                vocabulary,
            )

    texts = docs.select(col("doc_id").cast("long"), utf8_bytes("text").alias("text"))
    partitioned = (
        texts.repartitionByRange(files, "doc_id")
        if files
        else texts.repartitionByRange("doc_id")
    )
    manifest = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{path}/manifest")


def read_records(spark: SparkSession, directory: str) -> DataFrame:
    """Read all documents sequentially, with one task per file. Corrupt data raises :class:`CorruptRecord`.

    ``start`` is the total token count of all preceding documents, and ``ids`` holds the document's
    ``n_tokens`` token ids as little-endian unsigned 32-bit integers.
    """
    path = Location(spark, directory).absolute().path

    def scan_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in batch.to_pylist()):
            start = part["start"]
            for frames in _batch_frames(
                _scan_frames(path, part["part"], part["records"])
            ):
                doc_ids, lengths, token_ids = _decode_frames(frames)
                yield _build_document_batch(
                    doc_ids, start + np.cumsum(lengths) - lengths, lengths, token_ids
                )
                start += lengths.sum()

    return _parts(spark, path).mapInArrow(scan_parts, _DOCUMENTS_SCHEMA)


def read_index(spark: SparkSession, directory: str) -> DataFrame:
    """Read each record's ``part`` number, byte ``offset`` and ``size``, and global token offset (``start``)."""
    path = Location(spark, directory).absolute().path

    def read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in batch.to_pylist()):
            filesystem, file_path = _resolve_part_file(path, part["part"], "index")
            with filesystem.open_input_stream(file_path) as stream:
                offsets, sizes, starts = (
                    np.frombuffer(stream.read(), "<i8").reshape(-1, 3).T
                )
            columns = [
                np.full(len(offsets), part["part"], np.int32),
                offsets,
                sizes,
                starts + part["start"],
            ]
            yield pa.record_batch(columns, ["part", "offset", "size", "start"])

    return _parts(spark, path).mapInArrow(read_entries, _INDEX_SCHEMA)


def read_shuffled(spark: SparkSession, directory: str, seed: int) -> DataFrame:
    """Return the rows of :func:`read_records` in a random order determined by ``seed``. Only the index is shuffled."""
    path = Location(spark, directory).absolute().path

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = np.cumsum(batch["size"].to_numpy()) // _READ_BUFFER_BYTES
            for row_indices in np.split(
                np.arange(len(batch)), np.flatnonzero(np.diff(chunk_ids)) + 1
            ):
                entries = batch.take(row_indices)
                doc_ids, lengths, token_ids = _decode_frames(
                    _fetch_frames(path, entries.to_pylist())
                )
                yield _build_document_batch(
                    doc_ids, entries["start"], lengths, token_ids
                )

    return (
        read_index(spark, directory)
        .orderBy(xxhash64(lit(seed), "start"))
        .mapInArrow(fetch_records, _DOCUMENTS_SCHEMA)
    )


def encode_frames(payloads: list[bytes]) -> list[bytes]:
    """Encode each payload as a frame: length, length checksum, payload and payload checksum."""
    lengths = [len(payload).to_bytes(_LENGTH_BYTES, "little") for payload in payloads]
    checksums = [
        crc.to_bytes(_CHECKSUM_BYTES, "little")
        for crc in masked_crc32c(lengths + payloads).tolist()
    ]
    frame_fields = zip(
        lengths,
        checksums[: len(lengths)],
        payloads,
        checksums[len(lengths) :],
        strict=True,
    )
    return [b"".join(fields) for fields in frame_fields]


def _resolve_part_file(
    directory: str, part_id: int, extension: str
) -> tuple[fs.FileSystem, str]:
    filename = f"part-{part_id:05}.{extension}"
    if directory.startswith("file:"):
        return fs.LocalFileSystem(), f"{directory.removeprefix('file:')}/{filename}"
    return fs.FileSystem.from_uri(
        f"{directory.replace('s3a://', 's3://', 1)}/{filename}"
    )


def _write_part(
    directory: str,
    part_id: int,
    batches: Iterable[pa.RecordBatch],
    vocabulary: Vocabulary,
) -> pa.RecordBatch:
    filesystem, records_path = _resolve_part_file(directory, part_id, "records")
    _, index_path = _resolve_part_file(directory, part_id, "index")
    tmp_suffix = f".{uuid4().hex}.tmp"
    num_records = num_tokens = 0
    with filesystem.open_output_stream(
        records_path + tmp_suffix
    ) as records_out, filesystem.open_output_stream(
        index_path + tmp_suffix
    ) as index_out:
        for batch in batches:
            for rows, token_ids, offsets in vocabulary.encode(batch["text"]):
                spans = zip(
                    batch["doc_id"][rows].to_pylist(),
                    offsets[:-1],
                    offsets[1:],
                    strict=True,
                )
                frames = encode_frames(
                    [
                        _encode_payload(doc_id, token_ids[start:stop])
                        for doc_id, start, stop in spans
                    ]
                )
                sizes = np.array([len(frame) for frame in frames])
                index_columns = [
                    records_out.tell() + np.cumsum(sizes) - sizes,
                    sizes,
                    num_tokens + offsets[:-1],
                ]
                index_out.write(np.column_stack(index_columns).astype("<i8").tobytes())
                records_out.write(b"".join(frames))
                num_records, num_tokens = num_records + len(frames), num_tokens + len(
                    token_ids
                )
    for file_path in (records_path, index_path):
        filesystem.move(file_path + tmp_suffix, file_path)
    return pa.record_batch(
        {
            "part": pa.array([part_id], pa.int32()),
            "records": [num_records],
            "tokens": [num_tokens],
        }
    )


def _encode_payload(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    return (
        struct.pack(_HEADER_FORMAT, doc_id or 0, doc_id is not None, token_ids.itemsize)
        + token_ids.tobytes()
    )


def _parts(spark: SparkSession, directory: str) -> DataFrame:
    """Read the manifest with each file's ``start``, one row per task. The single-partition window covers only these rows."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{directory}/manifest")
    start = F.sum("tokens").over(Window.partitionBy(lit(0)).orderBy("part")) - col(
        "tokens"
    )
    return manifest.withColumn("start", start).repartition(max(1, manifest.count()))


def _scan_frames(directory: str, part_id: int, num_records: int) -> Iterator[bytes]:
    filesystem, file_path = _resolve_part_file(directory, part_id, "records")
    remaining_bytes = filesystem.get_file_info(file_path).size
    with filesystem.open_input_stream(
        file_path, buffer_size=_READ_BUFFER_BYTES
    ) as stream:
        for _ in range(num_records):
            prefix = stream.read(_PREFIX_BYTES)
            body_size = (
                int.from_bytes(prefix[:_LENGTH_BYTES], "little") + _CHECKSUM_BYTES
            )
            remaining_bytes -= _PREFIX_BYTES + body_size
            if remaining_bytes < 0:
                raise CorruptRecord(f"{file_path} ends inside a record")
            yield prefix + stream.read(body_size)


def _fetch_frames(directory: str, entries: list[dict]) -> list[bytes]:
    frames = [b""] * len(entries)
    indices_by_part: dict[int, list[int]] = {}
    for i, entry in enumerate(entries):
        indices_by_part.setdefault(entry["part"], []).append(i)
    for part_id, indices in indices_by_part.items():
        filesystem, file_path = _resolve_part_file(directory, part_id, "records")
        with filesystem.open_input_file(file_path) as stream:
            for i in indices:
                frames[i] = stream.read_at(entries[i]["size"], entries[i]["offset"])
    return frames


def _batch_frames(frames: Iterator[bytes]) -> Iterator[list[bytes]]:
    batch, batch_bytes = [], 0
    for frame in frames:
        batch.append(frame)
        batch_bytes += len(frame)
        if batch_bytes >= _READ_BUFFER_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _decode_frames(
    frames: list[bytes],
) -> tuple[list[int | None], np.ndarray, list[bytes]]:
    """Validate frame lengths and checksums, then return document ids, token counts and token ids as uint32."""
    payloads = [frame[_PREFIX_BYTES:-_CHECKSUM_BYTES] for frame in frames]
    if min(map(len, payloads)) < _HEADER_BYTES or encode_frames(payloads) != frames:
        raise CorruptRecord("a record fails its checksum")
    headers = [struct.unpack_from(_HEADER_FORMAT, payload) for payload in payloads]
    token_ids = [
        np.frombuffer(payload, f"<u{width}", offset=_HEADER_BYTES)
        .astype("<u4")
        .tobytes()
        for payload, (_, _, width) in zip(payloads, headers, strict=True)
    ]
    return (
        [doc_id if has_id else None for doc_id, has_id, _ in headers],
        np.array([len(ids) // 4 for ids in token_ids]),
        token_ids,
    )


def _build_document_batch(
    doc_ids: list[int | None],
    starts: np.ndarray,
    lengths: np.ndarray,
    token_ids: list[bytes],
) -> pa.RecordBatch:
    columns = [
        pa.array(doc_ids, pa.int64()),
        starts,
        lengths,
        pa.array(token_ids, pa.binary()),
    ]
    return pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
