"""Tests for the quality classifier. The texts and the junk injected into them are synthetic."""

import math
import re
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from shopvoice.llm import quality, queries
from shopvoice.llm.attention import ForwardPass, TrainingConfig, init_weights
from shopvoice.llm.passages import extract_passage_features
from shopvoice.llm.quality import QualityModel, train_quality_model
from tests.llm.corpus import (
    documents,
    preserves_extra_columns,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_multiset, create_df

LABELS_SCHEMA = "doc_id bigint, quality int"
JUNK_TEXT = " BUY!!! $$$ NOW ###" * 25


def make_text_with_junk(seed):
    """Return a long text and the offset of its junk passage. Even seeds give a clean text and None."""
    text = generate_text(seed, 900)
    offset = Random(seed).randrange(len(text))
    return (
        (text[:offset] + JUNK_TEXT + text[offset:], offset)
        if seed % 2
        else (text, None)
    )


def test_passage_features_match_reference_counts():
    texts = [
        b"",
        b"Buy buy BUY now, buy now,",
        "d\u00e9j\u00e0 vu\n".encode(),
        (generate_text(1, 150) + JUNK_TEXT).encode(),
    ]
    passage_counts, features = extract_passage_features(
        np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    )
    assert passage_counts.tolist() == [
        max(1, math.ceil(len(text) / 512)) for text in texts
    ]
    spans_per_text = (
        pairwise(i * len(text) // count for i in range(count + 1))
        for text, count in zip(texts, passage_counts)
    )
    passages = [
        (text, *span) for text, spans in zip(texts, spans_per_text) for span in spans
    ]
    for actual, (text, start, stop) in zip(features, passages, strict=True):
        byte_counts = Counter(min(byte, 128) for byte in text[start:stop])
        words = [
            match[0]
            for match in re.finditer(rb"\S+", text.lower())
            if start <= match.start() < stop
        ]
        bigrams = list(pairwise(words))
        repeat_counts = (
            len(words) - len(set(words)),
            len(bigrams) - len(set(bigrams)),
            sum(a == b for a, b in bigrams),
        )
        assert actual[:129] ** 2 == pytest.approx(
            [byte_counts[bucket] / max(1, stop - start) for bucket in range(129)]
        )
        assert (actual[129:-4] ** 2).sum() == pytest.approx(
            len(words) / max(64, len(words))
        )
        assert actual[-4:] == pytest.approx(
            [
                *(count / max(1, len(words)) for count in repeat_counts),
                (stop - start) / 512,
            ]
        )


def test_forward_pass_matches_per_bag_reference():
    rng = np.random.default_rng(1)
    bag_sizes = np.array([1, 4, 2])
    weights = {
        name: rng.normal(size=value.shape)
        for name, value in init_weights(5, TrainingConfig()).items()
    }
    instances = rng.normal(size=(7, 5))
    expected_scores = []
    for bag in np.split(instances, np.cumsum(bag_sizes)[:-1]):
        encoded = [
            np.tanh(instance @ weights["encode"] + weights["encode_bias"])
            for instance in bag
        ]
        gated = [
            np.tanh(x @ weights["content"]) / (1 + np.exp(-x @ weights["gate"]))
            for x in encoded
        ]
        pooled = np.average(
            encoded, axis=0, weights=[math.exp(x @ weights["attend"]) for x in gated]
        )
        expected_scores.append(
            1
            / (
                1
                + math.exp(-pooled @ weights["classify"] - weights["classify_bias"][0])
            )
        )
    assert ForwardPass(weights, instances, bag_sizes).score == pytest.approx(
        expected_scores
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bag_sizes = np.array([1, 4, 2])
    labels = np.array([1, 0, 0.5])
    instances = rng.normal(size=(7, 5))
    weights = init_weights(5, TrainingConfig(hidden=4, attention=3))

    def compute_loss(name, delta):
        score = ForwardPass(
            {**weights, name: weights[name] + delta}, instances, bag_sizes
        ).score
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for name, gradient in (
        ForwardPass(weights, instances, bag_sizes).gradients(labels).items()
    ):
        delta = 1e-6 * rng.normal(size=gradient.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_attention_locates_junk_passage_from_document_level_labels(spark):
    docs_df = documents(
        spark, [(seed, make_text_with_junk(seed)[0], "s") for seed in range(160)]
    )
    model = train_quality_model(
        docs_df,
        create_df(spark, [(seed, 1 - seed % 2) for seed in range(100)], LABELS_SCHEMA),
    )
    restored_model = QualityModel.from_json(model.to_json())
    for seed, (score, start, length) in (
        docs_df.filter("doc_id >= 100")
        .select("doc_id", restored_model.assess("text"))
        .collect()
    ):
        junk_offset = make_text_with_junk(seed)[1]
        assert (
            score > 0.7
            if junk_offset is None
            else score < 0.3
            and start < junk_offset + len(JUNK_TEXT)
            and junk_offset < start + length
        )


def test_edge_case_scores_depend_only_on_text(spark):
    rows = make_edge_case_rows()
    label_rows = [(row[0], i % 2) for i, row in enumerate(rows)] + [
        (rows[4][0], None),
        (rows[5][0], 0),
        (777, 1),
    ]
    models = [
        train_quality_model(
            documents(spark, rows, n), create_df(spark, label_rows, LABELS_SCHEMA)
        )
        for n in (1, 4)
    ]
    assert models[0].to_json() == models[1].to_json()
    scored_rows = (
        documents(spark, rows)
        .select("text", models[0].assess("text")["score"])
        .collect()
    )
    assert all(0 <= score <= 1 for _, score in scored_rows)
    assert len({(text or "", round(score, 9)) for text, score in scored_rows}) == len(
        {text or "" for text, _ in scored_rows}
    )
    filtered_rows = models[0].keep_good(documents(spark, rows)).collect()
    assert to_multiset(zip(row.text for row in filtered_rows)) == to_multiset(
        (text,) for text, score in scored_rows if score >= 0.7
    )
    assert preserves_extra_columns(filtered_rows)


def test_model_trained_without_labels_keeps_all_rows(spark):
    model = train_quality_model(
        documents(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert model.keep_good(documents(spark, make_edge_case_rows())).count() == len(
        make_edge_case_rows()
    )
    assert model.keep_good(documents(spark, [])).collect() == []


def test_training_sample_respects_document_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        quality, "train", lambda instances, sizes, *_: {"documents": len(sizes)}
    )
    docs_df = documents(
        spark, [(seed, generate_text(seed, 300)[:1000], "s") for seed in range(50)]
    )
    labels_df = create_df(spark, [(seed, 1) for seed in range(50)], LABELS_SCHEMA)
    assert train_quality_model(docs_df, labels_df, max_documents=7).weights == {
        "documents": 7
    }
    assert train_quality_model(docs_df, labels_df, max_bytes=12_500).weights == {
        "documents": 12
    }


def test_per_class_recall_is_high_on_held_out_sample_documents(spark, sample_dirs):
    labels_df = spark.read.parquet(str(sample_dirs / "sf0.1" / "labels.parquet"))
    scores_df = queries.quality_scores(spark, str(sample_dirs / "sf0.1"))
    held_out_rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out_rows
                    if row.quality == label
                ]
            )
            > 0.98
        )
