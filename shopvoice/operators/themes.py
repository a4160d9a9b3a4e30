"""Summarize each product's reviews into positive and negative themes in three aggregation stages.

Sentences are grouped by normalized wording, wordings by theme, and each product's top themes are rendered as a
paragraph. Every stage is an aggregation, so cost stays proportional to review count even for a heavily skewed product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    greatest,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from shopvoice.functions.expressions import with_pushdown_barrier, let
from shopvoice.functions.lexicon import ENGLISH_LEXICON, Lexicon, score_to_sentiment
from shopvoice.functions.text import (
    is_blank,
    render_template,
    sentences,
    normalize_whitespace,
    tokens,
)
from shopvoice.operators.joins import union_by_name
from shopvoice.schemas import CATEGORIES, NEGATIVE, POSITIVE

GENERAL_THEME = "general"
THEMES_PER_SENTIMENT = 3

_MAX_QUOTE_CHARS = 160
# The text after the last "but" determines a sentence's sentiment: "the old one broke, but this one lasts".
_BEFORE_CONTRAST_PATTERN = r"(?is)\A.*\bbut\b"


def extract_product_themes(
    reviews: DataFrame,
    lexicon: Lexicon = ENGLISH_LEXICON,
    labels: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Count ``reviews``, ``sentences`` and ``wordings`` and pick a ``quote`` per product, ``sentiment`` and ``theme``.

    Each sentence is counted once. Its theme is the first aspect term it mentions, such as ``battery``, falling back
    to its category and then ``general``. Sentiment is scored per sentence, so praise in a negative review is not
    counted as a complaint. Wordings are deduplicated ignoring case, punctuation and numeric values. The quote is the
    most frequent wording within the length limit, or the shortest if none fits.
    """
    aspect_terms = sorted(
        {cue for label in labels for cue in lexicon.cues.get(label, ())}
        - set(lexicon.sentiment_words)
    )

    def assign_theme(words: Column) -> Column:
        first_aspect = get(F.filter(words, lambda word: word.isin(aspect_terms)), 0)
        return coalesce(
            first_aspect,
            lexicon.classify_tokens(words, labels, require_hit=True),
            lit(GENERAL_THEME),
        )

    def score_sentence(sentence: Column) -> Column:
        return lexicon.score_tokens(
            tokens(regexp_replace(sentence, _BEFORE_CONTRAST_PATTERN, ""))
        )

    def classify_sentence(sentence: Column, score: Column) -> Column:
        words = array_except(tokens(sentence), col("own_name"))
        return struct(
            score_to_sentiment(score).alias("sentiment"),
            let(words, assign_theme).alias("theme"),
        )

    classified_sentences = (
        reviews.dropna(subset=["product", "review_text"])
        .select(
            "product",
            F.filter(
                sentences("review_text"), lambda sentence: ~is_blank(sentence)
            ).alias("parts"),
        )
        .withColumns(
            {
                "own_name": tokens("product"),
                "scores": transform("parts", score_sentence),
            }
        )
        .withColumn(
            "places",
            with_pushdown_barrier(zip_with("parts", "scores", classify_sentence)),
        )
        .select("product", "places", posexplode("parts").alias("position", "sentence"))
        .withColumn("place", col("places")[col("position")])
    )
    is_first_mention = array_position("places", col("place")) == col("position") + 1
    wording_hash = xxhash64(
        regexp_replace(array_join(tokens("sentence"), " "), r"\p{N}+", "0")
    )
    wording_counts = classified_sentences.groupBy(
        "product", "place.sentiment", "place.theme", wording_hash
    ).agg(
        count_if(is_first_mention).alias("reviews"),
        count("*").alias("sentences"),
        F.max(trim(normalize_whitespace("sentence"))).alias("sentence"),
    )
    length = F.length("sentence")
    quote_sort_key = struct(
        -greatest(length, lit(_MAX_QUOTE_CHARS)), "sentences", -length, "sentence"
    )
    return wording_counts.groupBy("product", "sentiment", "theme").agg(
        F.sum("reviews").alias("reviews"),
        F.sum("sentences").alias("sentences"),
        count("*").alias("wordings"),
        F.max(quote_sort_key)["sentence"].alias("quote"),
    )


def build_product_digests(
    reviews: DataFrame,
    lexicon: Lexicon = ENGLISH_LEXICON,
    per_side: int = THEMES_PER_SENTIMENT,
) -> DataFrame:
    """Return each product's ``review_count`` and a ``digest`` of its top positive and negative themes.

    Themes are ranked by distinct wording count, so varied feedback outranks repeated boilerplate, and
    ``general`` ranks last. The number of themes collected per product is bounded by the number of lexicon cues.
    """
    review_counts = (
        reviews.dropna(subset=["product", "review_text"])
        .groupBy("product")
        .agg(count("*").alias("written"))
    )
    theme_text = render_template('{theme} in {reviews} of them ("{quote}")')
    theme_entry = struct(
        col("theme") == GENERAL_THEME,
        -col("wordings"),
        -col("reviews"),
        theme_text.alias("line"),
    )

    def format_top_themes(sentiment: str) -> Column:
        ranked_themes = sort_array(
            collect_list(when(col("sentiment") == sentiment, theme_entry))
        )
        return coalesce(
            nullif(
                array_join(F.slice(ranked_themes["line"], 1, per_side), "; "), lit("")
            ),
            lit("none"),
        )

    per_product = (
        union_by_name(extract_product_themes(reviews, lexicon), review_counts)
        .groupBy("product")
        .agg(
            F.sum("written").alias("review_count"),
            *(
                format_top_themes(sentiment).alias(sentiment)
                for sentiment in (POSITIVE, NEGATIVE)
            ),
        )
    )
    digest = render_template(
        "Reviews of {product}: {review_count}. Main praise: {positive}. Main complaints: {negative}."
    )
    return per_product.select("product", "review_count", digest.alias("digest"))
