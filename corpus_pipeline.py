"""Corpus pipeline: quality filtering, boilerplate removal, near-deduplication, source mixing and sequence packing.

Each stage takes a Spark session, the output of the previous stage, and the input table directory. All stages
except the last preserve their input columns, regardless of name. Every stage processes full texts, holding one
at a time in memory, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from shopvoice.llm import queries
from shopvoice.llm.boilerplate import drop_boilerplate
from shopvoice.llm.frames import alias_passthrough_columns, restore_passthrough_columns
from shopvoice.llm.mixing import mix_sources, repeat_documents
from shopvoice.llm.simhash import drop_near_duplicates
from shopvoice.llm.texts import word_count
from shopvoice.sources.scratch import materialize, staging


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in ``sf_dir``.

    Each row is scored independently on its full text, with null treated as an empty string. If there are no
    labels, all rows are kept.
    """
    return queries.build_quality_model(spark, sf_dir).keep_good(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines from its texts and recompute ``n_chars``.

    All rows are kept, even if their text becomes empty. Null text stays null, and null sources form one group.
    """
    cleaned = drop_boilerplate(
        alias_passthrough_columns(docs, source=col("source"), text=col("text")),
        "source",
    )
    return restore_passthrough_columns(
        cleaned, text=col("text"), n_chars=length("text").cast("long")
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each group of near-duplicates.

    Null ids sort last, and identical rows collapse to one. Null, empty and blank texts are duplicates of each other.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the target source weights. Copies keep their ``doc_id``.

    Null sources form one group, texts with no words are dropped, and duplicate rows get the same repeat count.
    """
    sized_docs = alias_passthrough_columns(
        docs, doc_id=col("doc_id"), source=col("source"), size=word_count("text")
    )
    return restore_passthrough_columns(
        repeat_documents(mix_sources(sized_docs, queries.rotating_weights, "size"))
    )


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and return their chunks, with token ids, packed into training windows.

    Null or empty text yields only the end-of-text token id. Long texts span multiple windows, and duplicate rows
    are packed separately.
    """
    return queries.pack_for_training(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("boilerplate", remove_boilerplate),
    ("near_copies", remove_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, staging intermediate results as Parquet."""
    docs = queries.documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage_fn) = STAGES
    with staging(spark) as stage:
        for _, stage_fn in cleaning_stages:
            docs = stage.keep(stage_fn(spark, docs, sf_dir))
        return materialize(final_stage_fn(spark, docs, sf_dir))
