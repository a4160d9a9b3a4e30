"""Tests for product theme extraction and digests, using synthetic reviews."""

import re

from shopvoice.functions.lexicon import ENGLISH_LEXICON
from shopvoice.operators.themes import build_product_digests, extract_product_themes
from shopvoice.sources.dataset import Dataset
from tests import by_hand
from tests.support import column, create_df

HINGE_REVIEWS = [
    f"Awful. The hinge {defect} {when}."
    for defect in ("cracked", "broke off", "failed")
    for when in ("now", "again")
]
LAMP_REVIEWS = [
    *HINGE_REVIEWS,
    *["Late delivery!"] * 40,
    *["My old one broke, but this one is sturdy. I love it."] * 9,
    "Great battery. A great battery, truly. ",
    "",
]
ROWS = [
    *(("Screen Lamp", review) for review in LAMP_REVIEWS),
    ("Mug", None),
    ("Pen", " "),
    (None, "Bad."),
]


def test_digest_ranks_defect_with_varied_wording_above_repeated_phrase(spark):
    digests_df = build_product_digests(
        create_df(spark, ROWS, "product string, review_text string"), per_side=2
    )
    praise = 'battery in 1 of them ("Great battery."); product quality in 9 of them ("My old one broke, but this'
    complaints = 'hinge in 6 of them ("The hinge failed now."); delivery in 40 of them ("Late delivery!").'
    digests = {row.product: row for row in digests_df.collect()}
    assert digests["Screen Lamp"].digest.startswith(
        f"Reviews of Screen Lamp: 57. Main praise: {praise}"
    )
    assert digests["Screen Lamp"].digest.endswith(f"Main complaints: {complaints}")
    assert (
        digests["Pen"].digest
        == "Reviews of Pen: 1. Main praise: none. Main complaints: none."
    )


def test_complaint_quotes_have_negative_sentiment(spark, sample_dirs):
    reviews_df = Dataset(spark, str(sample_dirs / "sf0.01")).reviews()
    quotes = column(
        extract_product_themes(reviews_df).filter("sentiment = 'negative'"), "quote"
    )
    assert quotes and all(
        by_hand.score(re.split(r"(?i)\bbut\b", quote)[-1], ENGLISH_LEXICON) < 0
        for quote in quotes
    )


def test_every_sentence_is_counted(spark):
    themes = extract_product_themes(
        create_df(spark, ROWS, "product string, review_text string")
    ).collect()
    assert sum(row.sentences for row in themes) == 2 * 6 + 40 + 2 * 9 + 2
