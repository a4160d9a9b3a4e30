"""Setup helpers shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopvoice.operators.customers import customer_analytics, customer_summary
from shopvoice.operators.enrichment import WordListEnricher, with_sentiment
from shopvoice.plans import layers
from shopvoice.schemas import BRONZE_ORDERS, BRONZE_REVIEWS
from shopvoice.sources.dataset import Dataset
from shopvoice.sources.namespace import Namespace

SENTIMENTS_TABLE = "review_sentiments"


def build_word_list_enricher(dataset: Dataset) -> WordListEnricher:
    return WordListEnricher(dataset.lexicon())


def build_enriched_reviews(dataset: Dataset) -> DataFrame:
    return build_word_list_enricher(dataset)(dataset.reviews())


def review_sentiments(dataset: Dataset, reviews: DataFrame | None = None) -> DataFrame:
    """Add only the sentiment column to ``reviews``, which defaults to the dataset's reviews."""
    return with_sentiment(
        dataset.reviews() if reviews is None else reviews, dataset.lexicon(cues=False)
    )


def compute_gold(dataset: Dataset) -> DataFrame:
    """Compute gold directly from the inputs without writing any layer."""
    return customer_analytics(
        customer_summary(dataset.orders()), review_sentiments(dataset)
    )


def create_dataset_namespace(
    dataset: Dataset, purpose: str, *bronze_tables: str
) -> Namespace:
    """Create a namespace whose bronze tables reference the dataset's files, which are never copied or modified."""
    namespace = Namespace.scratch(dataset.spark, purpose)
    for name in bronze_tables:
        namespace.table(name).replace(dataset.files(name))
    return namespace


def create_gold_namespace(dataset: Dataset, purpose: str) -> Namespace:
    """Create a namespace with silver, the review sentiments, and the gold table built from them."""
    namespace = create_dataset_namespace(
        dataset, purpose, BRONZE_ORDERS, BRONZE_REVIEWS
    )
    layers.build_silver(namespace)
    namespace.table(SENTIMENTS_TABLE).replace(
        review_sentiments(dataset).select("order_id", "customer_id", "sentiment")
    )
    layers.build_gold(namespace, sentiments=SENTIMENTS_TABLE)
    return namespace
