"""Sketch- and sample-based estimates with known accuracy, using bounded memory or few model calls."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    log,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from shopvoice.functions.dates import truncate_to_month
from shopvoice.functions.draws import RandomSampler
from shopvoice.functions.expressions import safe_divide, hash_columns
from shopvoice.operators.enrichment import has_text, is_negative
from shopvoice.operators.joins import match, union_by_name
from shopvoice.operators.ranks import top_n_per_group
from shopvoice.sources.scratch import materialize
from shopvoice.sources.synthetic import DEFAULT_SEED

# 2^14 registers: a sketch of at most 16 KB with a standard error of 0.8%.
REACH_HLL_PRECISION = 14

_SKETCH_MERGE_PARTITIONS = 256


def build_reach_sketches(
    orders: DataFrame, precision: int = REACH_HLL_PRECISION
) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of distinct buyers per product and month."""
    # Hash the IDs first because the sketch ignores empty strings.
    buyer_sketch = hll_sketch_agg(xxhash64("customer_id"), precision)
    return (
        orders.dropna(subset=["product", "customer_id", "order_date"])
        .groupBy("product", truncate_to_month("order_date").alias("order_month"))
        .agg(count("*").alias("order_rows"), buyer_sketch.alias("sketch"))
    )


def customer_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per product and month, and per product overall (null ``order_month``)."""
    merged = sketches.groupingSets(
        [["product", "order_month"], ["product"]], "product", "order_month"
    ).agg(
        F.sum("order_rows").alias("order_rows"), hll_union_agg("sketch").alias("sketch")
    )
    # After a union, the estimate depends only on the sketch's registers and is independent of row order.
    return merged.withColumn(
        "buyers", hll_sketch_estimate(hll_union("sketch", "sketch"))
    ).drop("sketch")


def order_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Compute approximate order value percentiles per product, with a rank error of at most ``1 / accuracy``."""
    quantiles = percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        orders.dropna(subset="amount")
        .groupBy("product")
        .agg(
            count("*").alias("amount_count"),
            *(quantiles[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )


def top_complainers(
    enriched: DataFrame, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find customers who account for at least ``share`` of all negative reviews, using a frequent-items sketch.

    Counts are accurate to within half the ``tolerance``, as a share of all negative reviews, so no customer
    below ``share - tolerance`` is reported. Per-task sketches are merged in two stages.
    """
    if not 0 < tolerance < share:
        raise ValueError("the tolerance must lie between 0 and the share")
    max_items_tracked = math.ceil(8 / tolerance)
    top_k = lit(math.ceil(1 / (share - tolerance)))
    partial_sketches = (
        enriched.filter(is_negative() & col("customer_id").isNotNull())
        .groupBy(pmod(spark_partition_id(), lit(_SKETCH_MERGE_PARTITIONS)))
        .agg(
            call_function(
                "approx_top_k_accumulate", col("customer_id"), lit(max_items_tracked)
            ).alias("sketch"),
            count("*").alias("negatives"),
        )
    )
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function(
            "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
        ).alias("sketch"),
        F.sum("negatives").alias("total_negatives"),
    )
    return (
        merged.select(
            inline(call_function("approx_top_k_estimate", col("sketch"), top_k)),
            "total_negatives",
        )
        .filter(col("count") >= (share - tolerance / 2) * col("total_negatives"))
        .select(
            col("item").alias("customer_id"),
            col("count").alias("negative_estimate"),
            "total_negatives",
        )
    )


def estimate_negative_share(
    reviews: DataFrame,
    label: Callable[[DataFrame], DataFrame],
    rate: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate each month's negative share from a sample. Only sampled texts are passed to ``label``.

    Each review is sampled with probability ``rate``. Duplicate texts are labelled once and sampled
    proportionally as a group, so a common phrase is not included or excluded all at once. Sampling
    shuffles only digests and counts; texts are fetched only for the sampled digests.
    """
    if not 0 < rate <= 1:
        raise ValueError("the sampling rate must lie between 0 and 1")
    dated_reviews = reviews.filter(
        has_text() & col("review_date").isNotNull()
    ).withColumn("digest", hash_columns("review_text"))
    counts = dated_reviews.groupBy(
        truncate_to_month("review_date").alias("review_month"), "digest"
    ).agg(count("*").alias("copies"))
    random_offset = RandomSampler(seed, "review_month", "digest").fraction("sample")
    counts = materialize(
        counts.withColumn("sampled", floor(col("copies") * rate + random_offset))
    )
    sample = materialize(counts.filter(col("sampled") > 0).drop("copies"))
    texts = (
        dated_reviews.join(sample, "digest", "semi")
        .select("digest", "review_text")
        .distinct()
    )
    negative_sample = (
        label(texts).filter(is_negative()).select("digest").join(sample, "digest")
    )
    return (
        union_by_name(counts, negative_sample.withColumnRenamed("sampled", "bad"))
        .groupBy("review_month")
        .agg(
            F.sum("copies").alias("review_count"),
            F.sum("sampled").alias("sampled_count"),
            safe_divide(coalesce(F.sum("bad"), lit(0)), F.sum("sampled")).alias(
                "negative_share"
            ),
        )
    )


def spot_check(
    enriched: DataFrame, size: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a stratified uniform sample of ``size`` reviews per sentiment and category, without replacement.

    Each row gets an exponentially distributed arrival time and the earliest are selected. Duplicate rows are
    counted first, and only their ``size`` earliest times are generated. Sampling shuffles only digests; the
    selected digests, ``size`` per stratum, are then broadcast to fetch their texts.
    """
    group_keys = ["sentiment", "category"]
    text_reviews = enriched.filter(has_text()).withColumn(
        "digest", hash_columns("order_id", "review_text")
    )
    digest_counts = materialize(
        text_reviews.groupBy(*group_keys, "digest").agg(count("*").alias("copies"))
    )

    def add_interarrival_time(acc: Column, copy_number: Column) -> Column:
        remaining_copies = col("copies") - copy_number + 1
        return (
            acc
            - log(RandomSampler(seed, "digest", copy_number).fraction("wait"))
            / remaining_copies
        )

    arrivals = digest_counts.withColumn(
        "copy", explode(sequence(lit(1), least("copies", lit(size))))
    ).withColumn(
        "wait",
        aggregate(sequence(lit(1), col("copy")), lit(0.0), add_interarrival_time),
    )
    group_sizes = digest_counts.groupBy(*group_keys).agg(
        F.sum("copies").alias("group_size")
    )
    sample = materialize(
        match(
            top_n_per_group(arrivals, group_keys, ["wait", "digest"], size),
            group_sizes,
            group_keys,
            "inner",
        )
    )
    texts = (
        text_reviews.join(broadcast(sample), "digest", "semi")
        .select("digest", "order_id", "review_text")
        .distinct()
    )
    return sample.join(materialize(texts), "digest").select(
        *group_keys, "group_size", "order_id", "review_text"
    )
