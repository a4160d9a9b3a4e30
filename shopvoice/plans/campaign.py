"""Outreach job that logs contacts so customers are not emailed twice about the same complaints."""

from __future__ import annotations

from datetime import date

from pyspark.sql.functions import col, lit

from shopvoice.models.inference import Model
from shopvoice.models.registry import OFFLINE, find_model
from shopvoice.operators import outreach
from shopvoice.schemas import BRONZE_ORDERS, ENRICHED
from shopvoice.sources.namespace import Namespace

OUTREACH_LOG = "outreach_log"


def run_outreach(
    namespace: Namespace,
    today: date,
    model: str | Model = OFFLINE,
    *,
    sentiments: str = ENRICHED,
) -> int:
    """Draft an email for each customer due today, write the drafts to the outreach log and return their count.

    Rerunning a date overwrites that date's partition. Customers whose draft failed remain due.
    """
    log_table = namespace.partitioned(OUTREACH_LOG, "contacted_on")
    contacts = (
        log_table.read().filter(col("error").isNull()) if log_table.exists() else None
    )
    due_customers = outreach.get_customers_due_for_outreach(
        namespace.read(BRONZE_ORDERS), namespace.read(sentiments), contacts, today
    )
    drafts = outreach.draft_emails(
        outreach.with_email_prompt(due_customers), find_model(namespace.spark, model)
    )
    if not log_table.exists():
        return log_table.replace(drafts.withColumn("contacted_on", lit(today)))
    return log_table.replace_partition(today, drafts)
