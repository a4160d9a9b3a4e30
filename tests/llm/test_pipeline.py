"""Tests for the corpus pipeline stages, chained and in isolation. The injected documents are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from shopvoice.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    preserves_extra_columns,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_multiset


def test_chained_stages_each_take_effect_on_edge_case_rows(spark, sample_dirs):
    data_dir = str(sample_dirs / "sf0.01")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    sample_rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .join(labels_df, "doc_id")
        .orderBy("doc_id")
        .collect()
    )
    clean_texts = [
        row.text.replace("\n", " ")
        for row in sample_rows
        if row.quality and len(row.text) > 1000
    ][:12]
    boilerplate_rows = [
        (5000 + i, f"{text}\nAll rights are reserved.", "site")
        for i, text in enumerate(clean_texts)
    ]
    duplicate_row = (6000, boilerplate_rows[0][1], "site")
    junk_row = (6001, generate_text(1, 200).upper().replace(" ", "!! "), "site")
    docs_df = documents(
        spark, [*make_edge_case_rows(), *boilerplate_rows, duplicate_row, junk_row]
    ).withColumn("n_chars", length("text").cast("long"))

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        stage_outputs.append(docs_df.collect())
        assert docs_df.dtypes == input_dtypes and preserves_extra_columns(
            stage_outputs[-1]
        )
    filtered, cleaned, deduplicated, mixed = (
        {row.doc_id: row for row in rows} for rows in stage_outputs
    )
    assert junk_row[0] not in filtered and all(
        doc_id in filtered for doc_id, _, _ in [*boilerplate_rows, duplicate_row]
    )
    assert [
        (cleaned[row[0]].text, cleaned[row[0]].n_chars) for row in boilerplate_rows
    ] == [(text, len(text)) for text in clean_texts]
    assert (
        duplicate_row[0] not in deduplicated and boilerplate_rows[0][0] in deduplicated
    )
    assert (
        mixed.keys() <= deduplicated.keys()
        and 1 < max(Counter(row[:2] for row in stage_outputs[-1]).values()) <= 3
    )

    chunks = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert Counter(chunk.doc_id for chunk in chunks if chunk.start == 0) == Counter(
        row.doc_id for row in stage_outputs[-1]
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows_in_isolation(spark, sample_dirs, name):
    rows = make_edge_case_rows()
    docs_df = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df, str(sample_dirs / "sf0.001")
    )
    output_rows = result_df.collect()
    if name == "packing":
        assert Counter(
            chunk.doc_id for chunk in output_rows if chunk.start == 0
        ) == Counter(row[0] for row in rows)
        return
    output_counts = to_multiset(row[:3] for row in output_rows)
    input_counts = to_multiset(rows)
    assert result_df.dtypes == docs_df.dtypes and preserves_extra_columns(output_rows)
    num_blank = sum(not (row.text or "").encode().split() for row in output_rows)
    assert {
        "quality": all(
            count == input_counts[row] for row, count in output_counts.items()
        ),
        "boilerplate": output_counts == input_counts,
        "near_copies": output_counts < input_counts
        and num_blank == 1
        and len({row.text for row in output_rows}) == len(output_rows),
        "mixing": num_blank == 0 < len(output_rows)
        and all(count <= 3 * input_counts[row] for row, count in output_counts.items()),
    }[name]


def test_empty_input_produces_no_windows(spark, sample_dirs, tmp_path):
    for table in ("documents", "labels"):
        empty_df = spark.read.parquet(
            str(sample_dirs / "sf0.001" / f"{table}.parquet")
        ).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
