"""Select unhappy customers for outreach and draft emails to them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    desc_nulls_last,
    lit,
    row_number,
    struct,
    when,
)

from shopvoice.functions.dates import truncate_to_day, days_interval, truncate_to_month
from shopvoice.functions.expressions import safe_divide
from shopvoice.functions.text import render_template
from shopvoice.models import prompts
from shopvoice.models.inference import PROMPTS_PER_TASK, Model, generate, spread
from shopvoice.operators.enrichment import is_negative
from shopvoice.operators.joins import match, union_by_name
from shopvoice.operators.ranks import top_n_per_group
from shopvoice.schemas import NEGATIVE

MIN_NEGATIVE_REVIEWS = 2
CUSTOMERS_PER_RUN = 5
MAX_RECENT_REVIEWS = 3
COOLDOWN_DAYS = 45


def _candidate_sort_order() -> list[Column]:
    return [desc("negative_review_count"), asc("customer_id")]


def get_unhappy_customers(
    gold: DataFrame, min_negative: int = MIN_NEGATIVE_REVIEWS, limit: int | None = None
) -> DataFrame:
    """Return customers with at least ``min_negative`` negative reviews, optionally only the top ``limit`` by count."""
    unhappy_customers = gold.select("customer_id", "negative_review_count").filter(
        col("customer_id").isNotNull() & (col("negative_review_count") >= min_negative)
    )
    return (
        unhappy_customers
        if limit is None
        else unhappy_customers.orderBy(*_candidate_sort_order()).limit(limit)
    )


def rank_outreach_candidates(
    gold: DataFrame,
    min_negative: int = MIN_NEGATIVE_REVIEWS,
    limit: int = CUSTOMERS_PER_RUN,
) -> DataFrame:
    """Return the top ``limit`` customers by negative review count with a ``rank``, breaking ties by ascending id."""
    candidates = get_unhappy_customers(gold, min_negative, limit)
    return candidates.withColumn(
        "rank", row_number().over(Window.orderBy(*_candidate_sort_order()))
    )


def candidates_by_category(
    orders: DataFrame,
    enriched: DataFrame,
    min_negative: int = MIN_NEGATIVE_REVIEWS,
    limit: int = CUSTOMERS_PER_RUN,
) -> DataFrame:
    """Return the top ``limit`` customers per category, ranked by their negative review count in that category."""
    counts = (
        _filter_complaints(enriched)
        .groupBy("category", "customer_id")
        .agg(count("*").alias("negative_review_count"))
        .filter(col("negative_review_count") >= min_negative)
    )
    buyer_counts = counts.join(buyers(orders), "customer_id", "semi").select(
        counts.columns
    )
    return top_n_per_group(buyer_counts, ["category"], _candidate_sort_order(), limit)


def get_customers_due_for_outreach(
    orders: DataFrame,
    enriched: DataFrame,
    contacts: DataFrame | None,
    today: date,
    min_negative: int = MIN_NEGATIVE_REVIEWS,
    cooldown_days: int = COOLDOWN_DAYS,
) -> DataFrame:
    """Return customers with at least ``min_negative`` negative reviews not yet covered by an email.

    Reviews dated today or later are excluded; undated and late-arriving reviews are included. ``answered`` is the
    cumulative number of reviews covered if an email is sent today. ``contacts`` holds that count per
    ``customer_id`` and ``contacted_on`` date; contacts dated today or later are ignored. A customer is not due
    again until ``cooldown_days`` after their last contact.
    """
    eligible_complaints = _filter_complaints(enriched).filter(
        ~(truncate_to_day("review_date") >= today).eqNullSafe(True)
    )
    counts = eligible_complaints.groupBy("customer_id").agg(
        count("*").alias("answered")
    )
    unanswered_count = col("answered")
    if contacts is not None:
        prior_contacts = contacts.filter(col("contacted_on") < today).groupBy(
            "customer_id"
        )
        latest_contacts = prior_contacts.agg(
            F.max(struct("contacted_on", "answered")).alias("last")
        )
        in_cooldown = (
            datediff(lit(today), "last.contacted_on") < cooldown_days
        ).eqNullSafe(True)
        counts = counts.join(latest_contacts, "customer_id", "left").filter(
            ~in_cooldown
        )
        unanswered_count -= coalesce("last.answered", lit(0))
    candidates = counts.select(
        "customer_id", unanswered_count.alias("negative_review_count"), "answered"
    )
    return candidates.filter(col("negative_review_count") >= min_negative).join(
        buyers(orders), "customer_id", "semi"
    )


def outreach_effect(
    orders: DataFrame,
    enriched: DataFrame,
    emails: DataFrame,
    min_negative: int = MIN_NEGATIVE_REVIEWS,
    contact_days: int = 14,
    follow_up_days: int = 30,
) -> DataFrame:
    """Compute the reorder rate of unhappy customers by ``emailed`` status, per month and overall (null month).

    A customer becomes unhappy at their ``min_negative``-th dated negative review. Emails count within
    ``contact_days`` of that review, and orders count in the ``follow_up_days`` after the contact window. A customer
    is observed only if the order data extends to the end of their follow-up window. Staff choose whom to email, so
    the comparison is observational and does not establish causation.
    """
    dated_complaints = (
        _filter_complaints(enriched)
        .select("customer_id", col("review_date").alias("since"))
        .dropna()
    )
    unhappy_customers = top_n_per_group(
        dated_complaints, ["customer_id"], ["since"], min_negative
    ).filter(col("rank") == min_negative)
    order_events = orders.select(
        "customer_id", "order_date", lit(True).alias("is_order")
    )
    events = union_by_name(order_events, emails.select("customer_id", "sent_at"))
    unhappy_since = col("since")
    order_date = col("order_date")
    contact_end = unhappy_since + days_interval(contact_days)
    follow_up_end = unhappy_since + days_interval(contact_days + follow_up_days)
    customers = (
        match(
            events.dropna(subset="customer_id"),
            unhappy_customers,
            ["customer_id"],
            "inner",
        )
        .groupBy("customer_id", "since")
        .agg(
            F.max("is_order").alias("is_buyer"),
            (count_if(col("sent_at").between(unhappy_since, contact_end)) > 0).alias(
                "emailed"
            ),
            (
                count_if((order_date > contact_end) & (order_date <= follow_up_end)) > 0
            ).alias("reordered"),
        )
        .filter("is_buyer")
        .withColumns(
            {
                "unhappy_month": truncate_to_month(unhappy_since),
                "observed": follow_up_end <= orders.agg(F.max(order_date)).scalar(),
            }
        )
    )
    observed_count = count_if("observed")
    reorder_count = count_if(col("observed") & col("reordered"))
    return customers.groupingSets(
        [["unhappy_month", "emailed"], ["emailed"]], "unhappy_month", "emailed"
    ).agg(
        count("*").alias("customer_count"),
        observed_count.alias("observed_count"),
        reorder_count.alias("reorder_count"),
        safe_divide(reorder_count, observed_count).alias("reorder_rate"),
    )


def compute_relabelling_impact(
    orders: DataFrame,
    enriched: DataFrame,
    new_sentiment_col: str,
    min_negative: int = MIN_NEGATIVE_REVIEWS,
) -> DataFrame:
    """Return customers whose negative review count would change if ``new_sentiment_col`` replaced the sentiment.

    ``outreach`` gives the effect on their email eligibility: ``added``, ``dropped`` or ``unchanged``.
    """
    old_count = col("old_negatives")
    new_count = col("new_negatives")
    counts = enriched.groupBy("customer_id").agg(
        count_if(is_negative()).alias("old_negatives"),
        count_if(col(new_sentiment_col) == NEGATIVE).alias("new_negatives"),
    )
    was_unhappy = old_count >= min_negative
    is_unhappy = new_count >= min_negative
    eligibility_change = (
        when(was_unhappy == is_unhappy, "unchanged")
        .when(is_unhappy, "added")
        .otherwise("dropped")
    )
    return (
        counts.filter(old_count != new_count)
        .join(buyers(orders), "customer_id", "semi")
        .withColumn("outreach", eligibility_change)
    )


def select_complaint_details(enriched: DataFrame) -> DataFrame:
    """Select the negative reviews and columns required by :func:`outreach_context`."""
    return _filter_complaints(enriched).select(
        "customer_id", "product", "review_date", "category", "review_summary"
    )


def outreach_context(
    orders: DataFrame,
    complaints: DataFrame,
    min_negative: int = MIN_NEGATIVE_REVIEWS,
    max_recent: int = MAX_RECENT_REVIEWS,
) -> DataFrame:
    """Return each unhappy customer's most frequent complaint category and product, and latest review summaries.

    ``complaints`` comes from :func:`select_complaint_details` and is scanned twice. Ties are broken by ascending
    string order.
    """
    topic_counts = (
        complaints.unpivot("customer_id", ["category", "product"], "topic", "value")
        .dropna(subset="value")
        .groupBy("customer_id", "topic", "value")
        .agg(count("*").alias("mentions"))
    )
    newest_first = [desc_nulls_last("review_date"), asc("review_summary")]
    latest_summaries = top_n_per_group(
        complaints, ["customer_id"], newest_first, max_recent
    ).select("customer_id", struct("rank", "review_summary").alias("recent"))

    def most_frequent_value(topic: str) -> Column:
        sort_key = struct(-col("mentions"), "value")
        return F.min(when(col("topic") == topic, sort_key))["value"]

    context = (
        union_by_name(topic_counts, latest_summaries)
        .groupBy("customer_id")
        .agg(
            F.sum(when(col("topic") == "category", col("mentions"))).alias(
                "negative_review_count"
            ),
            most_frequent_value("category").alias("top_category"),
            most_frequent_value("product").alias("top_product"),
            array_sort(collect_list("recent"))["review_summary"].alias(
                "recent_summaries"
            ),
        )
    )
    return context.filter(col("negative_review_count") >= min_negative).join(
        buyers(orders), "customer_id", "semi"
    )


def buyers(orders: DataFrame) -> DataFrame:
    """Return the distinct ids of customers with at least one order."""
    return orders.select("customer_id").dropna().distinct()


def with_email_prompt(
    customers: DataFrame, template: str = prompts.OUTREACH_PROMPT
) -> DataFrame:
    return customers.withColumn("prompt", render_template(template))


def with_personal_prompt(context: DataFrame) -> DataFrame:
    """Add a prompt that tells the model what the customer complained about."""
    prompt = render_template(
        prompts.PERSONAL_OUTREACH_PROMPT,
        top_product=coalesce("top_product", lit("order")),
        recent_summaries=array_join("recent_summaries", "\n"),
    )
    return context.withColumn("prompt", prompt)


def draft_emails(
    requests: DataFrame, model: Model, prompts_per_task: int = PROMPTS_PER_TASK
) -> DataFrame:
    """Send each ``prompt`` to the model. Exactly one of ``draft_email`` and ``error`` is null."""
    responses = spread(requests, model, prompts_per_task).withColumn(
        "_answer", generate("prompt", model)
    )
    return responses.select(
        *requests.columns, col("_answer.reply").alias("draft_email"), "_answer.error"
    )


def draft_replies(
    enriched: DataFrame,
    model: Model,
    template: str = prompts.REPLY_PROMPT,
    prompts_per_task: int = PROMPTS_PER_TASK,
) -> DataFrame:
    """Draft a reply to each negative review. Reviews missing a value required by the template get no reply."""
    requests = enriched.filter(is_negative()).select(
        "order_id", render_template(template).alias("prompt")
    )
    return draft_emails(requests, model, prompts_per_task).withColumnRenamed(
        "draft_email", "reply"
    )


def _filter_complaints(enriched: DataFrame) -> DataFrame:
    return enriched.filter(is_negative() & col("customer_id").isNotNull())
