"""Declared schemas, table names and label sets shared by every layer."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_TIME = TimestampNTZType()
_LONG = LongType()
_MONEY = DoubleType()


def _schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


ORDERS = _schema(
    order_id=_TEXT, customer_id=_TEXT, product=_TEXT, order_date=_TIME, amount=_MONEY
)
REVIEWS = _schema(
    order_id=_TEXT,
    customer_id=_TEXT,
    product=_TEXT,
    review_text=_TEXT,
    review_date=_TIME,
)
ENRICHMENT = _schema(sentiment=_TEXT, category=_TEXT, review_summary=_TEXT)

CHANGE_HEADER = _schema(change_id=_LONG, changed_at=_TIME, change_type=_TEXT)
ORDER_CHANGES = _schema(*CHANGE_HEADER, *ORDERS)
REVIEW_CHANGES = _schema(*CHANGE_HEADER, *REVIEWS)

FEED_LINES = _schema(line_id=_LONG, file_name=_TEXT, received_at=_TIME, raw_line=_TEXT)
REJECTED_LINES = _schema(*FEED_LINES, reason=_TEXT)
REVIEW_LABELS = _schema(
    label_id=_LONG, order_id=_TEXT, review_text=_TEXT, sentiment=_TEXT, category=_TEXT
)
SENT_EMAILS = _schema(email_id=_LONG, customer_id=_TEXT, sent_at=_TIME)
DOCUMENTS = _schema(doc_id=_LONG, text=_TEXT)

PRODUCT_LIST = _schema(product_no=_LONG, product=_TEXT)
REVIEW_TEMPLATES = _schema(template_no=_LONG, template_text=_TEXT)
SENTIMENT_WORDS = _schema(word=_TEXT, kind=_TEXT)
CATEGORY_KEYWORDS = _schema(category=_TEXT, cue=_TEXT)

BRONZE_ORDERS = "bronze_orders"
BRONZE_REVIEWS = "bronze_reviews"
SILVER = "silver_customer_summary"
ENRICHED = "reviews_enriched"
GOLD = "gold_customer_analytics"
DRAFTS = "outreach_drafts"
REJECTED_ORDER_LINES = "quarantine_order_lines"
REJECTED_REVIEW_LINES = "quarantine_review_lines"

POSITIVE, NEUTRAL, NEGATIVE = SENTIMENTS = ("positive", "neutral", "negative")

# Review categories in priority order: ties resolve to the category listed first.
CATEGORIES = ("product quality", "shipping", "customer service", "price")
