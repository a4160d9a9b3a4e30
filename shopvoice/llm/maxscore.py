"""Top-k BM25 search within one segment, using MaxScore (Turtle and Flood, 1995) with term-pair upper bounds.

MaxScore stops scanning posting lists once the remaining terms cannot move an unseen document into the top k. The
standard upper bound is the sum of their maximum scores. However, two terms rarely reach their maxima in the same
document, and rare terms rarely co-occur at all, so the maximum over their intersection gives a tighter bound.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shopvoice.llm.postings import DIRECTORY_KEY, DOC_INDEX_DTYPE, unpack_counts

MAX_PAIR_DISTANCE = 2
"""Number of subsequent terms that each query term is paired with, in weight order."""


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, with ``k1`` in tenths and ``b`` in percent, so that sums are order-independent."""

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError("k1 is not negative, and b is from 0 to 100 percent")

    def dampings(
        self, doc_lengths: np.ndarray, documents: int, occurrences: int
    ) -> np.ndarray:
        """Return each document's length normalization term for the denominator of its impact scores.

        Uses Python integers because the intermediate product can overflow a long.
        """
        relative_lengths = (
            doc_lengths.astype(object) * (self.b_percent * documents) // occurrences
        ).astype(np.int64)
        return self.k1_tenths * (100 - self.b_percent + relative_lengths)

    @staticmethod
    def impacts(term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * term_freqs // (1000 * term_freqs + length_norms)


class PostingList(NamedTuple):
    docs: np.ndarray
    scores: np.ndarray
    peak: int

    def scores_of(self, docs: np.ndarray) -> np.ndarray:
        """Look up each document's score by binary search, returning 0 for documents not in the list."""
        positions = self.docs.searchsorted(docs)
        return self.scores.take(positions, mode="clip") * (
            self.docs.take(positions, mode="clip") == docs
        )


class SearchResult(NamedTuple):
    doc_ids: np.ndarray
    scores: np.ndarray
    postings_read: int


def pair_key(first: bytes, second: bytes) -> bytes:
    return first + b" " + second


class SegmentScorer:
    """Scores the documents of one segment.

    ``lists`` holds the segment's directory, its term posting lists (with a ``weight``) and its term-pair lists
    (with their maximum score in ``peak``).
    """

    def __init__(self, lists: pa.Table, bm25: Bm25, documents: int, occurrences: int):
        rows_by_key = {
            row["key"]: row
            for row in lists.select(
                ["key", "docs", "counts", "weight", "peak"]
            ).to_pylist()
        }
        directory = rows_by_key.pop(DIRECTORY_KEY)
        self.doc_ids = np.frombuffer(directory["docs"], "<i8")
        length_norms = bm25.dampings(
            unpack_counts(directory["counts"], len(self.doc_ids)),
            documents,
            occurrences,
        )
        self.terms: dict[bytes, PostingList] = {}
        self.pairs: dict[bytes, tuple[np.ndarray, int]] = {}
        for key, row in rows_by_key.items():
            docs = np.frombuffer(row["docs"], DOC_INDEX_DTYPE)
            if row["peak"] is not None:
                self.pairs[key] = docs, row["peak"]
                continue
            scores = row["weight"] * bm25.impacts(
                unpack_counts(row["counts"], len(docs)), length_norms[docs]
            )
            self.terms[key] = PostingList(
                docs.astype(np.intp), scores, int(scores.max())
            )

    def intersect(self, first: bytes, second: bytes) -> tuple[np.ndarray, int]:
        """Return the documents that score for both terms, and their maximum combined score."""
        longer, shorter = sorted(
            (self.terms[first], self.terms[second]),
            key=lambda postings: -len(postings.docs),
        )
        longer_scores = longer.scores_of(shorter.docs)
        common = np.flatnonzero(longer_scores)
        return shorter.docs[common].astype(DOC_INDEX_DTYPE), int(
            (shorter.scores[common] + longer_scores[common]).max(initial=0)
        )

    def bounds(self, terms: Sequence[bytes]) -> list[int]:
        """Return, for each ``n``, an upper bound on the score that the first ``n`` terms contribute to a document.

        Each cover of those terms by pairs and single terms gives a bound, and the tightest is kept. A document
        outside a pair's list may still contain one of its terms, so the pair's bound is at least either term's maximum.
        """
        max_scores = [self.terms[term].peak for term in terms]
        bounds = [0]
        for last, max_score in enumerate(max_scores):
            candidates = [bounds[last] + max_score]
            for first, (_, pair_max) in self._pairs_ending_at(terms, last):
                candidates.append(
                    bounds[first]
                    + max(pair_max, max_scores[first], max_score)
                    + sum(max_scores[first + 1 : last])
                )
            bounds.append(min(candidates))
        return bounds

    def search(self, terms: Sequence[bytes], k: int, floor: int = 1) -> SearchResult:
        """Return the top ``k`` documents scoring at least ``floor``. ``terms`` must be sorted by ascending weight."""
        terms = [term for term in terms if term in self.terms]
        posting_lists = [self.terms[term] for term in terms]
        bounds = self.bounds(terms)
        threshold, postings_read = floor, 0
        if floor == 1 and len(seed_docs := self._likely_docs(terms, k)) >= k:
            threshold = max(
                floor,
                _kth_largest(
                    sum(postings.scores_of(seed_docs) for postings in posting_lists), k
                ),
            )
            postings_read = len(seed_docs) * len(posting_lists)

        # Scan the essential lists in full, rarest term first, while an unseen document could still reach the top k.
        scores = np.zeros(len(self.doc_ids), np.int64)
        while bounds[len(posting_lists)] >= threshold:
            postings = posting_lists.pop()
            scores[postings.docs] = partial_scores = (
                scores[postings.docs] + postings.scores
            )
            threshold = max(threshold, _kth_largest(partial_scores, k))
            postings_read = postings_read + len(partial_scores)

        # Probe the non-essential lists only for documents whose upper bound still reaches the threshold.
        docs = np.flatnonzero(scores >= threshold - bounds[len(posting_lists)])
        scores = scores[docs]
        while posting_lists and len(docs):
            scores += posting_lists.pop().scores_of(docs)
            threshold = max(threshold, _kth_largest(scores, k))
            postings_read = postings_read + len(docs)
            is_candidate = scores >= threshold - bounds[len(posting_lists)]
            docs = docs[is_candidate]
            scores = scores[is_candidate]
        top_k = np.lexsort([self.doc_ids[docs], -scores])[:k]
        return SearchResult(self.doc_ids[docs[top_k]], scores[top_k], postings_read)

    def _pairs_ending_at(
        self, terms: Sequence[bytes], last: int
    ) -> Iterator[tuple[int, tuple[np.ndarray, int]]]:
        for first in range(max(0, last - MAX_PAIR_DISTANCE), last):
            if pair := self.pairs.get(pair_key(terms[first], terms[last])):
                yield first, pair

    def _likely_docs(self, terms: Sequence[bytes], k: int) -> np.ndarray:
        """Return seed documents from the rarest term pairs. Any ``k`` documents give a safe initial threshold."""
        seed_docs: set[int] = set()
        for last in reversed(range(len(terms))):
            for _, (docs, _) in self._pairs_ending_at(terms, last):
                seed_docs.update(docs[: 2 * k].tolist())
            if len(seed_docs) >= 2 * k:
                break
        return np.array(sorted(seed_docs), np.intp)


def _kth_largest(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0
