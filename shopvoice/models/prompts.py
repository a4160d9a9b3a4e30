"""Prompt templates. Free text comes last so that it cannot be mistaken for an instruction."""

OUTREACH_PROMPT = (
    "You work in customer service. In under 100 words, draft a short, empathetic email to a customer "
    "who has left {negative_review_count} negative reviews.\n"
    "Customer ID: {customer_id}"
)

PERSONAL_OUTREACH_PROMPT = (
    "You work in customer service. In under 100 words, draft a personal, empathetic email that responds "
    "to this customer's complaints. Promise nothing but a follow-up.\n"
    "Customer ID: {customer_id}\n"
    "Negative reviews: {negative_review_count}\n"
    "Main topic: {top_category}\n"
    "Main product: {top_product}\n"
    "Latest complaints:\n{recent_summaries}"
)

REPLY_PROMPT = "Reply to {customer_id} about {product}: {review_text}"

SINGLE_LABEL_PROMPT = (
    "Read the product review below. Answer with its {task}, which is one of {labels}, and with nothing else.\n"
    "Review: {review_text}"
)

ANALYSIS_PROMPT = (
    "Read the product review below. Answer with one JSON object and nothing else. Its members: "
    '"sentiment" is positive, neutral or negative; "category" is one of {labels}; "summary" says in one '
    "line and in your own words what the customer reports.\n"
    "Review: {review_text}"
)
