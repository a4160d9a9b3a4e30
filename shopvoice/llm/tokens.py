"""Tokenize text inside Spark tasks using a Hugging Face ``tokenizers`` file."""

import os
import re
import string
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shopvoice.llm.texts import (
    build_binary_array,
    flatten_binary_array,
    iter_text_batches,
)

_PORTION_BYTES = 2 << 20
_CACHED_WORDS = 800_000
_MAX_CACHED_WORD_BYTES = 64
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_LATIN_WORD_PATTERN = re.compile(f" ?[{_LATIN_LETTERS}]+")
_PROBE_WORDS = (
    "It",
    "'s",
    " 12",
    " of",
    " YouTube",
    "  Word",
    ",",
    "\n\nand",
    " \u00c9t\u00e9",
    " (e",
    ".g",
    ".)",
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """A tokenizer and its end-of-document token ID. The tokenizer file is read once and broadcast.

    No special tokens are added. Special tokens that appear literally in a text get the library's default handling.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        definition = Path(path).read_text(encoding="utf-8")
        max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self.dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        self._end_id = end_id
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Encode UTF-8 texts inside a task, yielding each batch's row slice, flat token IDs and per-row offsets."""
        # Python workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = _CachingEncoder(
                state["definition"], self._end_id, self.dtype
            )
        for row_slice, data, offsets in iter_text_batches(texts, _PORTION_BYTES):
            yield row_slice, *state["encoder"].encode(data, offsets)
            pa.default_memory_pool().release_unused()


class _CachingEncoder:
    """Tokenizes each distinct word once and caches the result, which is much faster than tokenizing each text.

    Text is split where whitespace begins and where punctuation follows a letter. Words with only Latin letters
    go directly to the tokenizer's model, using a per-letter mapping derived from its normalizer and pre-tokenizer.
    If a probe shows that either optimization would change the token IDs, whole texts are encoded instead.
    """

    def __init__(self, definition: str, end_id: int, dtype: np.dtype):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._dtype = dtype
        self._cache = pa.record_batch(
            {"word": [b""], "ids": [np.array([end_id], dtype).tobytes()]}
        )
        self._spelling = {ord(letter): self._spelt(letter) for letter in _LATIN_LETTERS}
        self._spelling[ord(" ")] = self._spelt(" a").removesuffix(self._spelt("a"))

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._is_letter = _build_byte_mask(string.ascii_letters)
        self._is_mark = _build_byte_mask(
            set(string.punctuation).difference(*added_tokens)
        )
        is_split_safe = not any(
            token.isalpha() or token.split() != [token] for token in added_tokens
        )
        probe_ids = [
            token_id for word in _PROBE_WORDS for token_id in self._word_ids(word)
        ]
        self._by_word = is_split_safe and probe_ids == self._text_ids(
            "".join(_PROBE_WORDS)
        )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_word_start = np.zeros(len(data), bool)
        is_word_start[offsets[:-1][np.diff(offsets) > 0]] = True
        if self._by_word:
            before_punct = np.flatnonzero(self._is_mark[data[1:]])
            is_word_start[before_punct[self._is_letter[data[before_punct]]] + 1] = (
                is_word_start[_find_word_boundaries(data)]
            ) = True
        # Append an empty word to each text as a placeholder for the end-of-document token.
        boundaries = np.sort(
            np.concatenate([np.flatnonzero(is_word_start), offsets[1:], offsets[-1:]]),
            kind="stable",
        )
        words = build_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = flatten_binary_array(
            self._look_up(words.dictionary).take(words.indices)
        )
        end_offsets = word_offsets[np.flatnonzero(np.diff(boundaries) == 0) + 1]
        return ids.view(self._dtype), np.append(0, end_offsets // self._dtype.itemsize)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each distinct word's token IDs. The cache is columnar, as Python objects use several times the memory."""
        match_indices = pc.index_in(self._cache["word"], value_set=words)
        hits = self._cache.filter(match_indices.is_valid())
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        misses = self._encoded(words.take(miss_indices))
        cacheable = misses.filter(
            pc.less_equal(pc.binary_length(misses["word"]), _MAX_CACHED_WORD_BYTES)
        )
        self._cache = pa.concat_batches(
            [hits if len(self._cache) > _CACHED_WORDS else self._cache, cacheable]
        )
        return pa.concat_arrays([hits["ids"], misses["ids"]]).take(
            np.argsort(np.append(hit_indices, miss_indices))
        )

    def _encoded(self, words: pa.Array) -> pa.RecordBatch:
        encode = self._word_ids if self._by_word else self._text_ids
        decoded_words = (
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        )
        ids = [np.array(encode(word), self._dtype).tobytes() for word in decoded_words]
        return pa.record_batch({"word": words, "ids": pa.array(ids, pa.binary())})

    def _word_ids(self, word: str) -> list[int]:
        if _LATIN_WORD_PATTERN.fullmatch(word):
            return [
                token.id
                for token in self._model.tokenize(word.translate(self._spelling))
            ]
        return self._text_ids(word)

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _spelt(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
        )


def _build_byte_mask(characters: Iterable[str]) -> np.ndarray:
    return np.isin(np.arange(256), [ord(character) for character in characters])


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces and line feeds that are guaranteed to follow a non-whitespace character.

    In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    """
    space_offsets = np.flatnonzero((data[3:] == 0x20) | (data[3:] == 0x0A)) + 3
    prev1, prev2, prev3 = (data[space_offsets - lag] for lag in (1, 2, 3))
    return space_offsets[
        (prev1 > 0x20)
        & ((prev1 < 0x80) | ((prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))))
    ]
