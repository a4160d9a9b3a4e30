"""Model responses are cached incrementally to avoid paying for duplicate calls. The reviews are synthetic."""

import pytest
from pyspark import TaskContext
from shopvoice.operators.outreach import draft_emails
from shopvoice.schemas import REVIEWS
from tests.support import to_multiset, column, create_df


def make_review_rows(*texts):
    return [(None, "C1", "Lamp", text, None) for text in texts]


def test_task_count_scales_with_prompt_count(spark):
    def make_partition_id_model():
        return lambda prompts: [str(TaskContext.get().partitionId())] * len(prompts)

    prompts_df = create_df(spark, zip(map(str, range(60))), "prompt string").distinct()
    counts_by_task = to_multiset(
        draft_emails(prompts_df, make_partition_id_model, prompts_per_task=10).select(
            "draft_email"
        )
    )
    assert len(counts_by_task) == 6 and max(counts_by_task.values()) == 10
