"""Tests for fingerprints based on locally consistent parsing, using synthetic texts."""

from itertools import groupby, pairwise

import numpy as np
import pytest

from shopvoice.llm import queries
from shopvoice.llm.fingerprints import (
    fingerprint,
    estimate_similarity,
    compute_phrase_signatures,
    iter_phrases,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import column, create_df


def parse_last_text_phrases(*texts):
    """Parse the texts as one batch and return the last text's phrases as (start, length, hash)."""
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    levels = (
        zip(starts - offsets[-2], lengths, hashes)
        for _, starts, lengths, hashes in iter_phrases(data, offsets, 1)
    )
    return {phrase for level in levels for phrase in level if phrase[0] >= 0}


def splitmix64(value):
    """Hash an integer with the SplitMix64 mixing function."""
    value = (value + 0x9E3779B97F4A7C15) % 2**64
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        value = (value ^ value >> shift) * multiplier % 2**64
    return value ^ value >> 31


def reference_parse_phrases(text):
    """Parse a single text in pure Python and return its phrases as (start, length, hash)."""
    level, phrases = [
        (i, 1, splitmix64(byte)) for i, byte in enumerate(text.encode())
    ], set()

    def merge_groups(groups, combine_hashes):
        for group in groups:
            phrase = (
                group[0][0],
                sum(child[1] for child in group),
                splitmix64(combine_hashes([child[2] for child in group])),
            )
            phrases.update([phrase] if len(group) > 1 else [])
            yield phrase if len(group) > 1 else group[0]

    def reduce_colour(left, current):
        bit = (
            0
            if left is None
            else next(bit for bit in range(64) if (left ^ current) >> bit & 1)
        )
        return 2 * bit + (current >> bit & 1)

    while len(level) > 1:
        runs = [list(run) for _, run in groupby(level, lambda phrase: phrase[2])]
        level = list(merge_groups(runs, lambda hashes: hashes[0] + len(hashes)))
        colours = [phrase_hash for _, _, phrase_hash in level]
        for _ in range(4):
            colours = [reduce_colour(*pair) for pair in pairwise([None, *colours])]
        local_maxima = [
            i
            for i in range(2, len(level) - 1)
            if colours[i - 1] < colours[i] > colours[i + 1]
        ]
        blocks = [
            level[start:stop]
            for start, stop in pairwise([0, *local_maxima, len(level)])
        ]
        level = list(
            merge_groups(
                blocks,
                lambda hashes: sum(
                    h * (splitmix64(256 + i) | 1) for i, h in enumerate(hashes)
                ),
            )
        )
    return phrases


def test_parsing_matches_reference_implementation():
    for text in [
        *filter(None, EDGE_CASE_TEXTS),
        generate_text(6, 800),
        "ab" * 99 + "aab" * 50,
    ]:
        assert parse_last_text_phrases("before", text) == reference_parse_phrases(text)


@pytest.mark.parametrize("offset", [1, 2, 3, 17, 1000])
def test_interior_phrases_are_shift_invariant(offset):
    passage = generate_text(1, 2000)
    prefix = generate_text(2, 500)[:offset]
    shifted = {
        (start - offset, length, h)
        for start, length, h in parse_last_text_phrases(
            prefix + passage + generate_text(3, 50)
        )
    }
    baseline = parse_last_text_phrases(passage)
    assert all(
        phrase in shifted
        for phrase in baseline
        if phrase[1] <= 100 and 1000 < phrase[0] < len(passage) - 1000
    )
    assert (
        len(baseline - shifted) < 80
        and max(length for _, length, _ in baseline & shifted) > 500
    )


def test_phrase_hashes_are_collision_free_and_independent_of_batch():
    for text in (generate_text(4, 3000), "ab" * 500 + "a" * 300, "xy"):
        phrases = parse_last_text_phrases(text)
        assert phrases == parse_last_text_phrases(
            text[0] * 3, "", generate_text(5, 9), text
        )
        hash_text_pairs = {
            (h, text[start : start + length]) for start, length, h in phrases
        }
        assert len(hash_text_pairs) == len({h for h, _ in hash_text_pairs})
        assert max(length for _, length, _ in phrases) == len(text)


def test_similarity_reflects_text_overlap(spark):
    text = generate_text(6, 1000)
    unrelated_text = generate_text(7, 1000)
    variants = [
        text,
        "Preface. " + text,
        text[:3000] + unrelated_text[:3000],
        unrelated_text,
        "",
        None,
    ]
    pairs_df = create_df(
        spark,
        [(text, variant) for variant in variants] + [(None, ""), ("a", "b")],
        "one string, two string",
    )
    identical, shifted, half_overlap, *rest = column(
        pairs_df, estimate_similarity(fingerprint("one"), fingerprint("two"))
    )
    assert identical == 1 and shifted > 0.9 and 0.15 < half_overlap < 0.55
    assert rest == pytest.approx([0, 0, 0, 1, 0], abs=0.1)


def test_edge_case_fingerprints_are_deterministic_and_collision_free(spark):
    rows = make_edge_case_rows()
    results = [
        documents(spark, rows, num_partitions)
        .select("text", fingerprint("text"))
        .collect()
        for num_partitions in (1, 5)
    ]
    pairs = {(text or "", fp) for text, fp in results[0] + results[1]}
    assert (
        len(pairs) == len({text for text, _ in pairs}) == len({fp for _, fp in pairs})
    )
    assert documents(spark, []).select(fingerprint("text")).collect() == []


def test_signatures_detect_short_shared_passage_in_long_dissimilar_texts(spark):
    passage = generate_text(12, 50)
    texts = [
        f"{generate_text(seed, 10_000)} {passage} {generate_text(seed + 1, 10_000)}"
        for seed in (13, 15)
    ]
    pair_df = create_df(spark, [tuple(texts)], "one string, other string")
    assert (
        column(pair_df, estimate_similarity(fingerprint("one"), fingerprint("other")))[
            0
        ]
        < 0.1
    )
    docs_df = documents(
        spark, [(doc_id, text, "s") for doc_id, text in enumerate(texts)]
    )
    signature_rows = compute_phrase_signatures(
        docs_df, min_bytes=len(passage) // 10
    ).collect()
    other_signatures = {row.signature for row in signature_rows if row.doc_id == 1}
    shared_phrases = [
        texts[0][row.start :][: row.length]
        for row in signature_rows
        if row.doc_id == 0 and row.signature in other_signatures
    ]
    assert any(phrase in passage for phrase in shared_phrases)


def test_matching_signatures_locate_shared_passage(spark):
    passage = generate_text(8, 120)
    texts = [
        generate_text(9, 70) + passage,
        passage + generate_text(10, 90),
        generate_text(11, 200),
        None,
    ]
    rows = [(doc_id, text, "s") for doc_id, text in enumerate(texts, start=1)]
    signature_rows = compute_phrase_signatures(documents(spark, rows)).collect()
    matches = [
        (a, b)
        for a in signature_rows
        for b in signature_rows
        if a.signature == b.signature and a.doc_id < b.doc_id
    ]
    assert {(a.doc_id, b.doc_id, a.start - b.start) for a, b in matches} == {
        (1, 2, len(generate_text(9, 70)))
    }


def test_sample_fingerprints_are_deterministic_with_few_collisions(spark, sample_dirs):
    data_dir = str(sample_dirs / "sf0.01")
    rows = (
        queries.document_fingerprints(spark, data_dir)
        .join(queries.documents(spark, data_dir), "doc_id")
        .collect()
    )
    texts = {row.text for row in rows}
    pairs = {(row.text, row.fingerprint) for row in rows}
    assert len(pairs) == len(texts) < 1.05 * len({row.fingerprint for row in rows})
