"""Build and update the posting lists of an inverted index segment, stored as Arrow rows."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopvoice.llm.texts import build_binary_array, iter_text_batches
from shopvoice.llm.vectors import steps

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
POSTINGS_SCHEMA = "segment long, key binary, docs binary, counts binary, documents long, occurrences long"
"""One row per segment and term: ``docs`` holds segment-local document indices and ``counts`` the term frequencies.
The ``DIRECTORY_KEY`` row instead holds each document's id and length in terms, plus the total length."""

DIRECTORY_KEY = b""
DOC_INDEX_DTYPE = np.dtype("<u2")

_PORTION_BYTES = 2 << 20
# Lowercases A-Z and replaces every byte that does not match ``TERM_PATTERN`` with a space.
_TOKENIZE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def segments(docs: pa.RecordBatch, max_bytes: int) -> Iterator[dict[str, pa.Array]]:
    """Index ``doc_id`` and ``text`` in evenly sized segments, yielding ``POSTINGS_SCHEMA`` columns except ``segment``."""
    for chunk in steps(docs, np.iinfo(DOC_INDEX_DTYPE).max):
        num_bytes = chunk["text"].nbytes
        for segment_slice, _, _ in iter_text_batches(
            chunk["text"],
            math.ceil(num_bytes / math.ceil(num_bytes / max_bytes) * 1.05),
        ):
            texts = chunk["text"][segment_slice]
            partials = [
                _count_terms(row_slice.start, data, offsets)
                for row_slice, data, offsets in iter_text_batches(texts, _PORTION_BYTES)
            ]
            if any(len(partial.terms) for partial in partials):
                yield _merge_postings(
                    chunk["doc_id"][segment_slice].to_numpy(), partials
                )


def ids_in(directories: pa.Array) -> pa.Array:
    """Decode the ``docs`` values of directory rows into lists of document ids."""
    return pa.array(
        [np.frombuffer(docs.as_py(), "<i8") for docs in directories],
        pa.list_(pa.int64()),
    )


def without_documents(lists: pa.Table, removed: pa.Table) -> pa.Table:
    """Drop the ``doc_id`` values in ``removed`` from one segment's postings. Returns no rows if no terms remain."""
    is_directory = pc.equal(lists["key"], DIRECTORY_KEY)
    directory = lists.filter(is_directory).to_pylist()[0]
    terms = lists.filter(pc.invert(is_directory))
    doc_ids = np.frombuffer(directory["docs"], "<i8")
    keep_doc = ~np.isin(doc_ids, removed["doc_id"].to_numpy())
    doc_indices = np.frombuffer(b"".join(terms["docs"].to_pylist()), DOC_INDEX_DTYPE)
    keep_posting = keep_doc[doc_indices]
    if not keep_posting.any():
        return lists.slice(0, 0)
    counts = unpack_counts(b"".join(terms["counts"].to_pylist()), len(doc_indices))[
        keep_posting
    ]
    old_sizes = terms["documents"].to_numpy()
    sizes = np.add.reduceat(
        keep_posting, np.cumsum(old_sizes) - old_sizes, dtype=np.int64
    )
    remaining = _PartialPostings(
        terms["key"].combine_chunks().filter(sizes > 0),
        sizes[sizes > 0],
        (np.cumsum(keep_doc) - 1).astype(DOC_INDEX_DTYPE)[doc_indices[keep_posting]],
        counts.astype(np.min_scalar_type(counts.max())),
        unpack_counts(directory["counts"], len(doc_ids))[keep_doc],
    )
    columns = _merge_postings(doc_ids[keep_doc], [remaining])
    return pa.table({"segment": lists["segment"][: len(columns["key"])], **columns})


def unpack_counts(packed: bytes, num_docs: int) -> np.ndarray:
    """Decode a posting list's ``counts``, which are stored in the smallest integer type that fits the segment."""
    return np.frombuffer(packed, f"<u{len(packed) // num_docs}").astype(np.int64)


class _PartialPostings(NamedTuple):
    """Concatenated posting lists for a batch of texts, with the ``lengths`` of those texts in terms."""

    terms: pa.Array
    sizes: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


def _count_terms(
    first_doc_index: int, data: np.ndarray, offsets: np.ndarray
) -> _PartialPostings:
    normalized = build_binary_array(
        np.frombuffer(data.tobytes().translate(_TOKENIZE_TABLE), np.uint8), offsets
    )
    words = pc.ascii_split_whitespace(normalized.view(pa.string()))
    num_texts = len(normalized)
    is_term = pc.greater(pc.binary_length(words.flatten()), 0)
    text_indices = words.value_parent_indices().filter(is_term).to_numpy()
    encoded = words.flatten().filter(is_term).view(pa.binary()).dictionary_encode()
    postings, counts = np.unique(
        encoded.indices.to_numpy().astype(np.int64) * num_texts + text_indices,
        return_counts=True,
    )
    sizes = np.bincount(postings // num_texts)
    doc_indices = (postings % num_texts + first_doc_index).astype(DOC_INDEX_DTYPE)
    downcast_counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
    return _PartialPostings(
        encoded.dictionary,
        sizes,
        doc_indices,
        downcast_counts,
        np.bincount(text_indices, minlength=num_texts),
    )


def _merge_postings(
    doc_ids: np.ndarray, partials: list[_PartialPostings]
) -> dict[str, pa.Array]:
    """Merge partial posting lists by term. The stable sort keeps document indices ascending within each list."""
    terms, *arrays = zip(*partials, strict=True)
    sizes, doc_indices, counts, lengths = map(np.concatenate, arrays)
    encoded = pa.concat_arrays(terms).dictionary_encode()
    order = np.argsort(np.repeat(encoded.indices.to_numpy(), sizes), kind="stable")
    doc_frequencies = np.bincount(encoded.indices.to_numpy(), sizes).astype(np.int64)
    offsets = np.append(0, np.cumsum(doc_frequencies))
    columns = {
        "key": (DIRECTORY_KEY, encoded.dictionary),
        "docs": (
            doc_ids.astype("<i8").tobytes(),
            build_binary_array(doc_indices[order], offsets),
        ),
        "counts": (
            lengths.astype("<u8").tobytes(),
            build_binary_array(counts[order], offsets),
        ),
        "documents": (np.count_nonzero(lengths), pa.array(doc_frequencies)),
        "occurrences": (lengths.sum(), pa.nulls(len(doc_frequencies), pa.int64())),
    }
    return {
        name: pa.concat_arrays([pa.array([first], rest.type), rest])
        for name, (first, rest) in columns.items()
    }
