"""Obfuscation-tolerant word and phrase matching with a single Aho-Corasick automaton."""

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import accumulate

import ahocorasick

STEM_WILDCARD = "*"

# Homoglyphs of each Latin letter: digits, then Cyrillic, Greek and other letters. Because "1" can mean either
# "i" or "l", both normalize to "i".
_HOMOGLYPHS = {
    "a": "4аαɑ",
    "b": "8вβ",
    "c": "сϲ",
    "d": "ԁđ",
    "e": "3еєε",
    "g": "9ɡ",
    "h": "нһΗ",
    "i": "1lіӏιıł",
    "j": "ј",
    "k": "кκ",
    "m": "мΜ",
    "n": "ηΝ",
    "o": "0оοø",
    "p": "рρ",
    "s": "5ѕ",
    "t": "7тτ",
    "u": "υμ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγΥ",
    "z": "2ζ",
}
_SYMBOL_TO_LETTER = {"@": "a", "$": "s", "!": "i"}

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
_SYMBOL_PATTERN = re.compile(r"[@$!](?:(?<!!)|(?=\w))")
_NUMBER_PATTERN = re.compile(r"[0-9](?<![\w@$].)[0-9]*+(?![\w@$])")
_LETTER_RUN_PATTERN = re.compile(r"([a-z])\1*")
_LONG_RUN_PATTERN = re.compile(r"([a-z])\1\1\1+")
_MIN_FUZZY_MATCH_LETTERS = 4
_EXCEPTION_ID = -1


class TextNormalizer(dict):
    """Normalizes text to lower-case words separated by single spaces, caching each character's translation.

    Accents and invisible characters are removed, homoglyphs map to Latin letters, and each ideograph becomes a
    separate word. Standalone numbers are masked so they cannot spell a term, and long letter runs are truncated
    to a fixed length.
    """

    def __call__(self, text: str) -> str:
        normalized = " ".join(_NUMBER_PATTERN.sub("0", text).translate(self).split())
        return _LONG_RUN_PATTERN.sub(
            lambda run: min(run[0], _elongated_letter_pattern(run[1]), key=len),
            normalized,
        )

    def origins(self, text: str) -> list[tuple[int, int]]:
        """Return the span of each normalized word in the original text, including trailing combining marks."""
        end_offsets = list(accumulate(len(self[ord(character)]) for character in text))
        word_spans = (
            word.span() for word in re.finditer("[^ ]+", text.translate(self))
        )
        return [
            (
                bisect_right(end_offsets, start),
                max(bisect_left(end_offsets, end) + 1, bisect_right(end_offsets, end)),
            )
            for start, end in word_spans
        ]

    def __missing__(self, code_point: int) -> str:
        decomposed = _HOMOGLYPH_TO_LATIN.get(chr(code_point)) or unicodedata.normalize(
            "NFKD", chr(code_point)
        )
        casefolded = "".join(
            _HOMOGLYPH_TO_LATIN.get(part, part.casefold()) for part in decomposed
        )
        self[code_point] = "".join(
            _normalize_character(_HOMOGLYPH_TO_LATIN.get(character, character))
            for character in casefolded
        )
        return self[code_point]


class TermMatcher:
    """Matches ``terms`` in a text, ignoring matches that fall inside one of the ``exceptions``.

    Each entry matches whole words, unless it ends in ``STEM_WILDCARD``, which allows any suffix. An entry of four
    or more Latin letters also matches with one letter elongated, as in "stuuupid", and, if it is a single word,
    with its letters separated, as in "s.c.u.m". All variants are compiled into the same automaton.
    """

    def __init__(self, terms: Sequence[str], exceptions: Iterable[str] = ()):
        self._fold = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        for term_id, entry in [
            *enumerate(terms),
            *((_EXCEPTION_ID, phrase) for phrase in exceptions),
        ]:
            if not (normalized := self._fold(entry)):
                raise ValueError(f"{entry!r} has no letters to match")
            for pattern in _build_variant_patterns(
                normalized, entry.endswith(STEM_WILDCARD)
            ):
                _, term_ids = self._automaton.get(pattern, (0, ()))
                self._automaton.add_word(pattern, (len(pattern), (*term_ids, term_id)))
        self._automaton.make_automaton()

    def count(self, text: str) -> tuple[Counter[int], int]:
        """Return the match count per term, keyed by index in ``terms``, and the text's word count.

        A symbol may be a letter, as in "$cum", or punctuation, as in "@idiot". Both interpretations are matched,
        and each term gets the higher count.
        """
        normalized = self._fold(text)
        counts = self._find(normalized)
        substituted, num_symbols = _replace_symbols(text)
        return (
            counts | self._find(self._fold(substituted)) if num_symbols else counts
        ), normalized.count(" ") + bool(normalized)

    def locate(self, text: str) -> list[tuple[int, int, int]]:
        """Return sorted ``(start, end, term index)`` matches, trying symbols as both letters and punctuation.

        Offsets are code points in the original text. A stem match spans the whole word.
        """
        matches = set()
        for variant in {text, _replace_symbols(text)[0]}:
            normalized = self._fold(variant)
            if spans := self._spans(normalized):
                space_offsets = [
                    space.start() for space in re.finditer(" ", f" {normalized} ")
                ]
                word_spans = self._fold.origins(variant)
                for start, end, term_id in spans:
                    first = word_spans[bisect_right(space_offsets, start)]
                    last = word_spans[bisect_left(space_offsets, end) - 1]
                    matches.add((first[0], last[1], term_id))
        return sorted(matches)

    def _find(self, normalized: str) -> Counter[int]:
        return Counter(term_id for _, _, term_id in self._spans(normalized))

    def _spans(self, normalized: str) -> list[tuple[int, int, int]]:
        """Return the matches not covered by an exception, as ``(start, end, term index)``.

        Offsets refer to the space-padded text; ``start`` is exclusive and ``end`` is inclusive.
        """
        matches = (
            self._automaton.iter(f" {normalized} ") if len(self._automaton) else ()
        )
        spans = [
            (end - length, end, term_id)
            for end, (length, term_ids) in matches
            for term_id in term_ids
        ]
        exception_spans = sorted(
            (start, end) for start, end, term_id in spans if term_id == _EXCEPTION_ID
        )
        starts = [start for start, _ in exception_spans]
        max_ends = [-1, *accumulate((end for _, end in exception_spans), max)]
        return [
            (start, end, term_id)
            for start, end, term_id in spans
            if max_ends[bisect_right(starts, start)] < end
        ]


def _build_variant_patterns(normalized: str, is_stem: bool) -> set[str]:
    """Return the spelling variants of a normalized entry, padded with spaces to enforce word boundaries."""
    padded = f" {normalized}" if is_stem else f" {normalized} "
    if (
        not normalized.isascii()
        or len(normalized.replace(" ", "")) < _MIN_FUZZY_MATCH_LETTERS
    ):
        return {padded}
    # A stem already matches when its last letter is elongated, so a variant for that would double-count the word.
    runs = (
        run for run in _LETTER_RUN_PATTERN.finditer(padded) if run.end() < len(padded)
    )
    patterns = {
        padded,
        *(
            padded[: run.start()]
            + _elongated_letter_pattern(run[1])
            + padded[run.end() :]
            for run in runs
        ),
    }
    return patterns if " " in normalized else patterns | {f" {' '.join(normalized)} "}


def _elongated_letter_pattern(letter: str) -> str:
    """Return a run of ``letter`` longer than any in ordinary words.

    The letter "i" needs five because "l" normalizes to "i", which gives "million" four in a row.
    """
    return letter * (5 if letter == "i" else 3)


def _replace_symbols(text: str) -> tuple[str, int]:
    return _SYMBOL_PATTERN.subn(lambda symbol: _SYMBOL_TO_LETTER[symbol[0]], text)


def _normalize_character(character: str) -> str:
    if unicodedata.category(character) in ("Mn", "Mc", "Me", "Cf"):
        return ""
    if not character.isalnum():
        return " "
    return (
        f" {character} "
        if unicodedata.east_asian_width(character) == "W"
        else character
    )
