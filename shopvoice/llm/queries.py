"""Predefined queries over the corpus operators. Each takes a SparkSession and a directory of Parquet tables.

The queries return compact summaries, such as checksums of token ids; use the operators directly for the full data.
"""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, lpad, xxhash64

from shopvoice.llm.boilerplate import drop_boilerplate
from shopvoice.llm.fingerprints import fingerprint
from shopvoice.llm.mixing import Source, mix_sources
from shopvoice.llm.negatives import mine_hard_negatives
from shopvoice.llm.neighbours import top_inner_products
from shopvoice.llm.packing import pack_documents
from shopvoice.llm.quality import QUALITY_THRESHOLD, QualityModel, train_quality_model
from shopvoice.llm.records import read_records, write_records
from shopvoice.llm.search import SearchIndex
from shopvoice.llm.sharding import assign_shards
from shopvoice.llm.simhash import find_near_duplicate_groups
from shopvoice.llm.texts import utf8_bytes, word_count
from shopvoice.llm.tokens import Vocabulary, resolve_tokenizer_path
from shopvoice.llm.toxicity import TOXICITY_THRESHOLD, train_toxic_lexicon
from shopvoice.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from shopvoice.llm.vectors import quantize
from shopvoice.sources.dataset import Dataset
from shopvoice.sources.scratch import materialize, create_scratch_folder

NUM_SHARDS = 8
WINDOW_TOKENS = 1024
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
DOCUMENTS_PER_ITEM = 50


def lines_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its source's boilerplate lines removed."""
    return drop_boilerplate(
        documents(spark, data_dir).select("doc_id", "source", "text"), "source"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix, with at most three copies of each."""
    sizes = materialize(
        documents(spark, data_dir).select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    mixed = mix_sources(sizes, rotating_weights, "size")
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shuffled, byte-balanced shards, counting one separator per text."""
    text = utf8_bytes("text")
    sizes = documents(spark, data_dir).select(
        "doc_id",
        (length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    sharded = assign_shards(sizes, NUM_SHARDS, xxhash64("doc_id", "text_crc32"), "size")
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training windows, with a checksum of its token ids."""
    pieces = pack_for_training(documents(spark, data_dir))
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint, computed from the phrase identifiers of its full text."""
    return documents(spark, data_dir).select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, holdout flag and highest-attention passage."""
    assessment = build_quality_model(spark, data_dir).assess("text").alias("assessment")
    scored = (
        documents(spark, data_dir)
        .select("doc_id", assessment)
        .select("doc_id", "assessment.*")
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    held_out = _is_held_out().alias("held_out")
    return scored.select(
        "doc_id", held_out, "score", predicted, "passage_start", "passage_bytes"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES``, falling back to host reputation."""
    classified = classify_urls(
        Dataset(spark, data_dir).read_as_found("pages"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust", "exposure"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every 50th embedding, quantised with a scale of 256."""
    vectors = read_embeddings(spark, data_dir).select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, 5)


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary records of token ids, then read them back and checksum each record."""
    output_dir = create_scratch_folder(spark, "records").path
    write_records(
        documents(spark, data_dir),
        Vocabulary(spark, resolve_tokenizer_path("word_bpe_49k.json"), end_id=2),
        output_dir,
    )
    return read_records(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and contributing terms, using a lexicon trained on 80% of the labels."""
    docs = documents(spark, data_dir)
    held_out = _is_held_out(fold=0, folds=5)
    lexicon = train_toxic_lexicon(
        docs, Dataset(spark, data_dir).read_as_found("labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = lexicon.score(docs.select("doc_id", "text"))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "terms"
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five positives for every 100th embedding, with up to ten hard negatives per positive."""
    return mine_sample_hard_negatives(read_embeddings(spark, data_dir))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top BM25 matches for each benchmark item, as candidates for benchmark contamination."""
    items = Dataset(spark, data_dir).read_as_found("benchmark")
    return (
        SearchIndex.build(documents(spark, data_dir))
        .with_pairs(items)
        .search(items, DOCUMENTS_PER_ITEM)
    )


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read_as_found("documents")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read_as_found("embeddings")


def mine_sample_hard_negatives(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        "vec_id", quantize("embedding").alias("vector"), "label"
    )
    return mine_hard_negatives(vectors.filter(col("vec_id") % 100 == 0), vectors)


def rotating_weights(sources: list[Source]) -> list[int]:
    """Return one weight per source, cycling through 1, 2 and 3."""
    return list(islice(cycle((1, 2, 3)), len(sources)))


def build_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the ``labels`` table, holding out 25% of the labels for evaluation."""
    labels = Dataset(spark, data_dir).read_as_found("labels")
    return train_quality_model(
        documents(spark, data_dir), labels.filter(~_is_held_out())
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into windows of ``WINDOW_TOKENS`` byte-level BPE tokens, adding a checksum of each piece's ids."""
    vocabulary = Vocabulary(
        docs.sparkSession, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    return pack_documents(docs, vocabulary, WINDOW_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )


def _is_held_out(fold: int = 2, folds: int = 4) -> Column:
    return (crc32(utf8_bytes("doc_id")) % folds).eqNullSafe(fold)
