"""Test toxicity scoring and lexicon training. The insults and their obfuscated spellings are synthetic test data."""

import math
import zlib
from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import lit

from shopvoice.llm import queries
from shopvoice.llm.folding import TextNormalizer, TermMatcher
from shopvoice.llm.toxicity import (
    DEFAULT_TOXIC_LEXICON,
    ToxicLexicon,
    train_toxic_lexicon,
)
from tests.llm.corpus import (
    documents,
    preserves_extra_columns,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_multiset, create_df, get_physical_plan

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    ("text", "found"),
    [
        *(
            (spelling, ["idiot*"])
            for spelling in [
                "IDIOTS!",
                "1d10t",
                "id!ot",
                "@idiot",
                "ídïöt",
                "id\u200biot",
            ]
        ),
        *(
            (spelling, ["scum"])
            for spelling in ["$cum", "scum$$$", "ѕсum", "ｓｃｕｍ", "𝐬𝐜𝐮𝐦", "SCUΜ"]
        ),
        ("K1LL \n y0u", ["kill you"]),
        ("Pond  5cum is scum", ["scum"]),
        ("真是笨蛋啊", ["笨蛋"]),
        *(
            (benign_text, [])
            for benign_text in [
                "scumble",
                "antiidiot",
                "room 507",
                "pond scum",
                "kill your darlings",
                "",
            ]
        ),
    ],
)
def test_matches_obfuscated_terms_and_ignores_benign_text(text, found):
    terms = ["idiot*", "scum", "kill you", "sot", "笨蛋"]
    assert [
        terms[term_id]
        for term_id in TermMatcher(terms, ["pond scum"]).count(text)[0].elements()
    ] == found


@pytest.mark.parametrize(
    ("text", "covered"),
    [
        ("you are a S.C.U.M, a s c u m", ["S.C.U.M", "s c u m"]),
        ("i-d-i-o-t-s", ["i-d-i-o-t"]),
        ("scuuum or scuuuuuuuum or scummm", ["scuuum", "scuuuuuuuum", "scummm"]),
        ("idi00000ts, idiotttt", ["idi00000ts", "idiotttt"]),
        ("kill yoooou, killlllll you", ["kill yoooou", "killlllll you"]),
        *(
            (benign_text, [])
            for benign_text in [
                "la ville",
                "scuum",
                "s o t",
                "sooot",
                "s c u mble",
                "pond scuuum",
            ]
        ),
    ],
)
def test_elongated_and_letter_separated_words_match_once(text, covered):
    matcher = TermMatcher(["idiot*", "scum", "kill you", "sot", "vile"], ["pond scum"])
    assert [text[start:end] for start, end, _ in matcher.locate(text)] == covered
    assert matcher.count(text)[0].total() == len(covered)


def test_automaton_agrees_with_brute_force_matching():
    rng = Random(1)
    vocabulary = ["a", "ab", "abc", "b", "ba", "c"]

    def find_spans(pattern, words):
        *leading_words, last_pattern = pattern.split()
        for start in range(len(words) - len(leading_words)):
            last_word = words[start + len(leading_words)]
            last_word_matches = (
                last_word.startswith(last_pattern[:-1])
                if last_pattern.endswith("*")
                else last_word == last_pattern
            )
            if (
                last_word_matches
                and words[start : start + len(leading_words)] == leading_words
            ):
                yield start, start + len(leading_words)

    for _ in range(300):
        words = rng.choices(vocabulary, k=rng.randrange(30))
        terms = [
            " ".join(rng.choices(vocabulary, k=rng.randint(1, 2)))
            + rng.choice(["", "*"])
            for _ in range(4)
        ]
        exceptions = [
            " ".join(rng.choices(vocabulary, k=rng.randint(2, 3))) for _ in range(6)
        ]
        exception_spans = [
            span for phrase in exceptions for span in find_spans(phrase, words)
        ]
        expected = [
            (start, end, term_id)
            for term_id, term in enumerate(terms)
            for start, end in find_spans(term, words)
            if not any(low <= start and end <= high for low, high in exception_spans)
        ]
        matcher, word_offsets = TermMatcher(terms, exceptions), [
            0,
            *accumulate(len(word) + 2 for word in words),
        ]
        assert matcher.count(", ".join(words)) == (
            Counter(term_id for *_, term_id in expected),
            len(words),
        )
        expected_spans = [
            (word_offsets[start], word_offsets[end] + len(words[end]), term_id)
            for start, end, term_id in expected
        ]
        assert matcher.locate(", ".join(words)) == sorted(expected_spans)


def test_masks_obfuscated_terms_and_preserves_other_text(spark):
    masked_by_text = {
        "ﬁne 12345 ½, 1D10TS! Pond scum.": "ﬁne 12345 ½, ******! Pond scum.",
        "\U0001f600 $cum and id\u200biot\u0301, dumb": "\U0001f600 **** and *******, dumb",
        "k1ll \n y0u, oh @idiot": "**********, oh @*****",
        "真是笨蛋啊": "真是**啊",
        "you idiot": "*********",
        generate_text(2, 20_000) + " scum": generate_text(2, 20_000) + " ****",
    }
    lexicon = ToxicLexicon(
        {**DEFAULT_TOXIC_LEXICON.weights, "笨蛋": 3.0, "you idiot": 2.0},
        DEFAULT_TOXIC_LEXICON.exceptions,
    )
    rows = make_edge_case_rows() + [(5000, text, "b") for text in masked_by_text]
    docs_df = documents(spark, rows).withColumns(
        {"masked": lit("mine"), "spans": lit("mine")}
    )
    result_df = lexicon.mask(docs_df, min_weight=1.5)
    actual = result_df.collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        (doc_id, masked_by_text.get(text, text), source)
        for doc_id, text, source in rows
    )
    assert preserves_extra_columns(actual) and all(
        bool(len(row.spans)) == (row.doc_id == 5000) for row in actual
    )
    assert [row.spans for row in actual if row.text == "*********"] == [
        [(0, 9, "you idiot"), (4, 9, "idiot*")]
    ]
    assert (
        get_physical_plan(result_df).count("ArrowEvalPython") == 1
        and lexicon.mask(docs_df.limit(0)).isEmpty()
    )


def test_scores_by_document_term_density_and_keeps_edge_case_rows(spark):
    toxic_rows = [
        (1, "You idiot, you scum", "b"),
        (2, "idiot scum " + generate_text(1, 2000), "b"),
    ]
    toxic_rows.append((3, generate_text(2, 20_000) + " idiot" * 400, "b"))
    docs_df = documents(spark, make_edge_case_rows() + toxic_rows).withColumns(
        {"score": lit("mine"), "found": lit("mine")}
    )
    scored_df = DEFAULT_TOXIC_LEXICON.score(docs_df)
    actual = scored_df.collect()
    densities = {
        row[1]: hits / (num_words + 50)
        for row, hits, num_words in zip(toxic_rows, (2, 2, 400), (4, 2002, 20_400))
    }
    expected = [
        1 / (1 + math.exp(4 - 300 * densities.get(row.text, 0))) for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(expected)
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        make_edge_case_rows() + toxic_rows
    ) and preserves_extra_columns(actual)
    assert [row.terms for row in actual if row.text == toxic_rows[0][1]] == [
        ["idiot*", "scum"]
    ]
    assert get_physical_plan(scored_df).count("ArrowEvalPython") == 1

    clean_df = DEFAULT_TOXIC_LEXICON.keep_clean(docs_df).select(
        "doc_id", "text", "source", "score"
    )
    assert to_multiset(clean_df) == to_multiset(
        (*row, "mine") for row in [*make_edge_case_rows(), toxic_rows[1]]
    )
    assert DEFAULT_TOXIC_LEXICON.score(docs_df.limit(0)).isEmpty() and ToxicLexicon(
        {}
    ).keep_clean(docs_df).count() == len(actual)


def test_worst_passage_matches_brute_force_sliding_window(spark):
    rng = Random(2)
    window_size = 12
    weights = {"dumb": 0.1, "scum": 0.3}
    vocabulary = [*weights, *["calm"] * 10]
    rows = [
        (n, " ".join(rng.choices(vocabulary, k=rng.randrange(60))), "b")
        for n in range(2000, 2060)
    ]

    def find_worst_passage(text):
        words = (text or "").split()
        match_positions = [pos for pos, word in enumerate(words) if word in weights]
        if not match_positions:
            return pytest.approx(1 / (1 + math.exp(4))), None, None
        windows = [
            [pos for pos in match_positions if start <= pos < start + window_size]
            for start in match_positions
        ]
        max_weight, neg_index = max(
            (round(sum(weights[words[i]] for i in window), 6), -n)
            for n, window in enumerate(windows)
        )
        score = 1 / (
            1 + math.exp(4 - 100 * max_weight / (min(window_size, len(words)) + 50))
        )
        return (
            pytest.approx(score),
            5 * windows[-neg_index][0],
            5 * windows[-neg_index][-1] + 4,
        )

    docs_df = documents(spark, make_edge_case_rows() + rows).withColumns(
        {"worst": lit("mine"), "passage_score": lit("mine")}
    )
    actual = ToxicLexicon(weights).worst_passages(docs_df, window_size).collect()
    assert [
        (row.passage_score, row.passage_start, row.passage_end) for row in actual
    ] == [find_worst_passage(row.text) for row in actual]
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        make_edge_case_rows() + rows
    ) and preserves_extra_columns(actual)
    assert DEFAULT_TOXIC_LEXICON.worst_passages(docs_df.limit(0)).isEmpty()


def test_finds_toxic_passage_in_long_text_and_scores_short_texts_in_full(spark):
    toxic_passage = "1d10t$, you $cum, drop dead and go to hell"
    texts = [
        f"{generate_text(1, 9000)} pond scum {toxic_passage} {generate_text(2, 9000)}",
        toxic_passage,
        "$cum",
    ]
    scored_df = DEFAULT_TOXIC_LEXICON.worst_passages(
        DEFAULT_TOXIC_LEXICON.score(
            documents(spark, [(n, text, "b") for n, text in enumerate(texts)])
        )
    )
    long_doc, *short_docs = sorted(scored_df.collect())
    assert (
        long_doc.score < 0.05
        and long_doc.passage_score > 0.9
        and long_doc.text[long_doc.passage_start : long_doc.passage_end]
        == toxic_passage
    )
    assert [row.passage_score for row in short_docs] == pytest.approx(
        [row.score for row in short_docs]
    )


def test_training_learns_stems_and_exceptions_regardless_of_partitioning(spark):
    rng = Random(3)
    rows = make_edge_case_rows()
    labels = [(None, 1), (-7, None), (-4, 0), (-4, 0)]
    for doc_id in range(2000, 2400):
        is_toxic = doc_id % 5 == 0
        insults = [f"grok{suffix}" for suffix in rng.sample("bcdfgh", 3)]
        injected_words = insults if is_toxic else ["grokery"] * (doc_id % 47 == 0)
        rows.append(
            (doc_id, " ".join([generate_text(doc_id, 60), *injected_words]), "b")
        )
        labels.append((doc_id, int(is_toxic)))
    lexicon, retrained_lexicon = (
        train_toxic_lexicon(
            documents(spark, rows, n), create_df(spark, labels, LABELS_SCHEMA)
        )
        for n in (2, 5)
    )
    assert lexicon == retrained_lexicon == ToxicLexicon.from_json(lexicon.to_json())
    assert TextNormalizer()("grokery") in lexicon.exceptions

    unseen_rows = [
        (1, "GR0Kz and grоkx", None),
        (2, "grokery grokery", None),
        (3, "idiot scum", None),
    ]
    assert to_multiset(
        lexicon.keep_clean(documents(spark, unseen_rows)).select("doc_id")
    ) == to_multiset([(2,)])


@pytest.mark.parametrize("marks", [[], [(-7, 0), (-4, 0)], [(-7, 0), (-4, 0), (-1, 1)]])
def test_uninformative_labels_leave_default_weights_unchanged(spark, marks):
    lexicon = train_toxic_lexicon(
        documents(spark, make_edge_case_rows()), create_df(spark, marks, LABELS_SCHEMA)
    )
    assert lexicon.weights == DEFAULT_TOXIC_LEXICON.weights


def test_classifies_held_out_sample_documents_accurately(spark, sample_dirs):
    data_dir = sample_dirs / "sf0.1"
    scores_df = queries.toxicity_scores(spark, str(data_dir))
    rows = scores_df.join(
        spark.read.parquet(str(data_dir / "labels.parquet")), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 99 * confusion_matrix[0, 1]
    )
