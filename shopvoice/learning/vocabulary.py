"""Feature hashing that bounds the vector size without dropping any terms."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, pmod, transform, xxhash64

NUM_HASH_BUCKETS = 1 << 20


def hash_terms(terms: Column) -> Column:
    """Map every term to one of ``NUM_HASH_BUCKETS`` buckets, regardless of vocabulary size."""
    return transform(
        terms, lambda term: pmod(xxhash64(term), lit(NUM_HASH_BUCKETS)).cast("string")
    )


def fit_bucket_vectorizer(
    df: DataFrame, input_col: str, output_col: str
) -> CountVectorizerModel:
    """Fit a binary vectorizer over the :func:`hash_terms` buckets that occur in ``df``.

    Unlike with ``HashingTF``, a bucket unseen in training is not a feature and so cannot affect predictions.
    """
    buckets = (
        df.select(explode(input_col).alias("slot"))
        .distinct()
        .repartition(1)
        .sortWithinPartitions("slot")
    )
    vectorizer = CountVectorizer(
        inputCol=input_col,
        outputCol=output_col,
        vocabSize=NUM_HASH_BUCKETS,
        binary=True,
    )
    return vectorizer.fit(buckets.select(array("slot").alias(input_col)))
