"""Queries that select outreach candidates and draft messages for them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shopvoice.models.inference import spread
from shopvoice.models.registry import OFFLINE, ModelRegistry, find_model
from shopvoice.models.sql import register_model_functions
from shopvoice.operators import outreach
from shopvoice.plans import campaign, layers
from shopvoice.queries.common import (
    SENTIMENTS_TABLE,
    build_enriched_reviews,
    compute_gold,
    create_dataset_namespace,
    review_sentiments,
)
from shopvoice.schemas import BRONZE_ORDERS, DRAFTS
from shopvoice.sources.dataset import Dataset
from shopvoice.sources.namespace import Namespace
from shopvoice.sources.scratch import materialize

REPLY_DRAFTS_TABLE = "review_reply_drafts"
CAMPAIGN_DATES = (date(2026, 4, 1), date(2026, 5, 1), date(2026, 7, 1))

DRAFT_EMAILS = """
    SELECT customer_id, negative_review_count, answer.reply AS draft_email, answer.error
    FROM (SELECT *, try_ai_query(:model, prompt) AS answer FROM {requests})
"""


def outreach_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five unhappy customers, ranked by negative review count."""
    return outreach.rank_outreach_candidates(compute_gold(Dataset(spark, data_dir)))


def outreach_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five unhappy customers per category, for routing to the responsible team."""
    dataset = Dataset(spark, data_dir)
    return outreach.candidates_by_category(
        dataset.orders(), build_enriched_reviews(dataset)
    )


def outreach_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unhappy customer's top complaint category, top product and latest review summaries."""
    dataset = Dataset(spark, data_dir)
    return outreach.outreach_context(
        dataset.orders(),
        materialize(outreach.select_complaint_details(build_enriched_reviews(dataset))),
    )


def outreach_drafts(
    spark: SparkSession, data_dir: str, model: str = OFFLINE
) -> DataFrame:
    """Generate and store an email draft for each of the top five unhappy customers."""
    namespace = Namespace.scratch(spark, "outreach_drafts")
    layers.build_drafts(namespace, model, gold=compute_gold(Dataset(spark, data_dir)))
    return namespace.read(DRAFTS)


def outreach_drafts_all(
    spark: SparkSession, data_dir: str, model: str = OFFLINE
) -> DataFrame:
    """Generate and store an email draft for every customer with two or more negative reviews."""
    namespace = Namespace.scratch(spark, "outreach_drafts_all")
    layers.build_drafts(
        namespace, model, gold=compute_gold(Dataset(spark, data_dir)), limit=None
    )
    return namespace.read(DRAFTS)


def outreach_drafts_sql(
    spark: SparkSession, data_dir: str, model: str = OFFLINE
) -> DataFrame:
    """Generate the same drafts as ``outreach_drafts_all``, calling the model by name from Spark SQL."""
    register_model_functions(spark)
    requests = outreach.with_email_prompt(
        outreach.get_unhappy_customers(compute_gold(Dataset(spark, data_dir)))
    )
    table = Namespace.scratch(spark, "outreach_drafts_sql").table(DRAFTS)
    partitioned_requests = spread(
        requests, ModelRegistry.from_session(spark).get(model)
    )
    table.replace(
        spark.sql(DRAFT_EMAILS, args={"model": model}, requests=partitioned_requests)
    )
    return table.read()


def outreach_drafts_served_model(
    spark: SparkSession, data_dir: str, models: ModelRegistry | None = None
) -> DataFrame:
    """Use a language model to draft a personalised email for each unhappy customer based on their complaints."""
    model = (models or ModelRegistry.from_session(spark)).language_model()
    drafts = outreach.draft_emails(
        outreach.with_personal_prompt(outreach_context(spark, data_dir)), model
    )
    table = Namespace.scratch(spark, "personal_drafts").table(DRAFTS)
    table.replace(drafts.drop("recent_summaries"))
    return table.read()


def outreach_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the reorder rates of unhappy customers with and without an outreach email."""
    dataset = Dataset(spark, data_dir)
    return outreach.outreach_effect(
        dataset.orders(), review_sentiments(dataset), dataset.read("outreach_log")
    )


def outreach_campaign(
    spark: SparkSession, data_dir: str, model: str = OFFLINE
) -> DataFrame:
    """Return the customers contacted in three outreach runs, each excluding complaints already addressed."""
    dataset = Dataset(spark, data_dir)
    namespace = create_dataset_namespace(dataset, "outreach_campaign", BRONZE_ORDERS)
    namespace.table(SENTIMENTS_TABLE).replace(
        review_sentiments(dataset).select("customer_id", "review_date", "sentiment")
    )
    for run_date in CAMPAIGN_DATES:
        campaign.run_outreach(namespace, run_date, model, sentiments=SENTIMENTS_TABLE)
    return namespace.read(campaign.OUTREACH_LOG).select(
        "contacted_on", "customer_id", "negative_review_count"
    )


def review_reply_drafts(
    spark: SparkSession, data_dir: str, model: str = OFFLINE
) -> DataFrame:
    """Draft a reply to each negative review. The ``error`` column is stored but not returned."""
    table = Namespace.scratch(spark, "reply_drafts").table(REPLY_DRAFTS_TABLE)
    table.replace(
        outreach.draft_replies(
            review_sentiments(Dataset(spark, data_dir)), find_model(spark, model)
        )
    )
    return table.read().drop("error")
