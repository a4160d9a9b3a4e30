"""Tests for text model calls. All prompts, responses and access tokens are fake."""

import json
import sys
from collections import Counter
from urllib.error import HTTPError

import pytest
from pyspark import cloudpickle
from shopvoice.models.served import ServedModel
from shopvoice.queries import outreach, outreach_sql
from shopvoice.schemas import BRONZE_REVIEWS, CATEGORIES, SENTIMENTS
from tests.support import assert_matches_sql, to_multiset, create_df, run_sql

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fake_enrich_by_length(review):
    """Return a fake LLM sentiment, category and summary derived from the review length."""
    return (
        SENTIMENTS[len(review) % 3],
        CATEGORIES[len(review) % 4],
        f"{len(review)} characters",
    )


def fake_analysis_response(prompt):
    return json.dumps(
        dict(
            zip(
                ("sentiment", "category", "summary"),
                fake_enrich_by_length(prompt.partition("\nReview: ")[2]),
            )
        )
    )


def make_prompts_df(spark, values):
    return create_df(spark, zip(values), "review_text string")


def fake_failing_model(prompt):
    if "!" in prompt:
        raise ValueError("too loud")
    return prompt.upper()


def test_served_model_retries_transient_errors_but_not_bad_requests(monkeypatch):
    monkeypatch.setenv("MODEL_TOKEN", "made-up")
    request_counts = Counter()

    def fake_transport(url, body, headers, timeout):
        request = json.loads(body)
        prompt = request["messages"][0]["content"]
        request_counts[prompt] += 1
        status = {
            "refused": 400,
            "down": 503,
            "limited": 429 if request_counts[prompt] < 3 else 200,
        }.get(prompt, 200)
        if status != 200:
            raise HTTPError(url, status, "no", None, None)
        reply = f"{request['model']} {prompt} {headers['Authorization']}"
        return json.dumps({"choices": [{"message": {"content": reply}}]}).encode()

    model = ServedModel(
        "https://models.example",
        "large",
        "MODEL_TOKEN",
        first_wait_seconds=0,
        transport=fake_transport,
    )
    success, rate_limited, bad_request, unavailable = model()(
        ["fine", "limited", "refused", "down"]
    )
    assert (success, rate_limited) == (
        "large fine Bearer made-up",
        "large limited Bearer made-up",
    )
    assert (bad_request.code, unavailable.code) == (400, 503)
    assert request_counts == {
        "fine": 1,
        "limited": 3,
        "refused": 1,
        "down": model.attempts,
    }


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (outreach.outreach_drafts, outreach_sql.UNHAPPIEST_CUSTOMERS),
        (outreach.outreach_drafts_all, outreach_sql.UNHAPPY_CUSTOMERS),
        (outreach.outreach_drafts_sql, outreach_sql.UNHAPPY_CUSTOMERS),
    ],
    ids=["five", "all", "sql"],
)
def test_each_unhappy_customer_gets_personalized_draft(
    spark, odd_dir, query, statement
):
    drafts = query(spark, odd_dir).collect()
    assert to_multiset(row[:2] for row in drafts) == to_multiset(
        row[:2] for row in run_sql(statement, odd_dir)[1]
    )
    for row in drafts:
        assert row.error is None and len(row.draft_email.split()) < 100
        assert row.draft_email.startswith(f"Dear customer {row.customer_id},")


def test_each_negative_review_gets_reply_unless_prompt_is_null(spark, odd_dir):
    replies = outreach.review_reply_drafts(spark, odd_dir)
    assert_matches_sql(replies.drop("reply"), outreach_sql.REPLY_PROMPTS, odd_dir)
    assert all(bool(row.reply) == (row.prompt is not None) for row in replies.collect())


def test_served_model_fails_fast_on_outage_and_honors_retry_after(monkeypatch):
    request_bodies, delays = [], []
    monkeypatch.setattr("time.sleep", delays.append)

    def fake_transport(url, body, headers, timeout):
        request_bodies.append(body)
        raise HTTPError(url, 503, "down", {"Retry-After": "30"}, None)

    model = ServedModel(
        "https://models.example",
        "big",
        concurrency=1,
        attempts=2,
        outage_after=3,
        transport=fake_transport,
    )
    assert all(
        isinstance(response, Exception) for response in model()(["prompt"] * 500)
    )
    assert len(request_bodies) == 6 and delays == [30] * 3
