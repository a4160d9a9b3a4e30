"""Topic discovery in negative reviews by clustering the complaint text."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from shopvoice.functions.expressions import select_option
from shopvoice.functions.lexicon import Lexicon
from shopvoice.functions.text import sentences, tokens
from shopvoice.operators.enrichment import is_negative, with_sentiment
from shopvoice.operators.ranks import top_n_per_group
from shopvoice.sources.scratch import materialize, write_intermediate

NUM_TOPICS = 12
MAX_ITERATIONS = 60

_NUM_HASH_BUCKETS = 1 << 15
_TERMS_PER_TOPIC_NAME = 5
_CONVERGENCE_TOLERANCE = 0.01

log = logging.getLogger(__name__)


def assign_complaint_topics(
    reviews: DataFrame,
    lexicon: Lexicon,
    topics: int = NUM_TOPICS,
    seed: int = 42,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return each negative review with its ``topic`` and the ``topic_terms`` that describe the topic.

    Topics are k-means clusters of hashed TF-IDF vectors over all terms, numbered by descending size.
    A review with no complaint terms left after filtering gets a null topic. A warning is logged if
    k-means has not converged after ``max_iterations``.
    """
    negative_reviews = with_sentiment(reviews, lexicon).filter(is_negative())
    terms = _extract_complaint_terms(lexicon).alias("terms")
    tokenized = negative_reviews.select(
        "order_id", "customer_id", "product", "review_text", terms
    )
    has_terms = array_size("terms") > 0
    written = write_intermediate(tokenized, with_terms=count_if(has_terms))
    tokenized = written.read(reviews.sparkSession)
    if not written.metrics["with_terms"]:
        null_columns = {
            "topic": lit(None).cast("int"),
            "topic_terms": lit(None).cast("string"),
        }
        return tokenized.withColumns(null_columns).drop("terms")

    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="counts",
            numFeatures=_NUM_HASH_BUCKETS,
            binary=True,
        ),
        IDF(inputCol="counts", outputCol="weights"),
        Normalizer(inputCol="weights", outputCol="features"),
        KMeans(
            k=topics,
            seed=seed,
            maxIter=max_iterations,
            tol=_CONVERGENCE_TOLERANCE,
            predictionCol="cluster",
        ),
    ]
    model = Pipeline(stages=stages).fit(tokenized.filter(has_terms).select("terms"))
    summary = model.stages[-1].summary
    if summary.numIter >= max_iterations:
        log.warning(
            "the complaint topics had not settled after %d passes", max_iterations
        )
    clustered = materialize(
        model.transform(tokenized).select(*tokenized.columns, "cluster")
    )
    names = _build_topic_names(clustered, written.metrics["with_terms"])
    sizes = summary.clusterSizes
    clusters_by_size = sorted(
        range(len(sizes)), key=lambda cluster: (-sizes[cluster], names.get(cluster, ""))
    )
    position = when(has_terms, array_position(lit(clusters_by_size), col("cluster")))
    return clustered.select(
        *tokenized.drop("terms").columns,
        (position - 1).cast("int").alias("topic"),
        select_option(
            [names.get(cluster, "") for cluster in clusters_by_size], position
        ).alias("topic_terms"),
    )


def _build_topic_names(clustered: DataFrame, num_reviews: int) -> dict[int, str]:
    """Name each cluster after its top terms by TF-IDF weight."""
    counts = (
        clustered.select("cluster", explode("terms").alias("term"))
        .groupBy("cluster", "term")
        .count()
    )
    idf = F.log(
        (num_reviews + 1) / (F.sum("count").over(Window.partitionBy("term")) + 1)
    )
    weighted = counts.withColumn("weight", col("count") * idf).filter(col("weight") > 0)
    top_terms = top_n_per_group(
        weighted, ["cluster"], [desc("weight"), "term"], _TERMS_PER_TOPIC_NAME
    )
    name = array_join(sort_array(collect_list(struct("rank", "term")))["term"], ", ")
    return dict(top_terms.groupBy("cluster").agg(name).collect())


def _extract_complaint_terms(lexicon: Lexicon) -> Column:
    """Extract the tokens of a review's negative sentences, excluding stop words, numbers and the product name."""
    stop_words = sorted(
        {*StopWordsRemover.loadDefaultStopWords("english"), *lexicon.negators}
    )
    sentence_tokens = transform(sentences("review_text"), tokens)
    negative_sentences = F.filter(
        sentence_tokens, lambda words: lexicon.score_tokens(words) < 0
    )
    words = array_except(
        flatten(negative_sentences), tokens(coalesce("product", lit("")))
    )
    return F.filter(
        words, lambda word: ~word.isin(stop_words) & word.rlike(r"\A\p{L}{2,}\z")
    )
