"""Re-enrich a subset of the stored reviews after a lexicon change, a model failure or a model replacement.

Only the key ranges whose enrichment results change are rewritten, and gold is updated with signed deltas.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exists, sha2, struct, when

from shopvoice.functions.lexicon import Lexicon
from shopvoice.functions.text import tokens
from shopvoice.operators.changes import ORDER_KEY
from shopvoice.operators.enrichment import Enricher, WordListEnricher, has_text
from shopvoice.operators.joins import join_lookup, match
from shopvoice.plans.incremental import TableEdit, apply_edits, has_pending_deltas
from shopvoice.schemas import ENRICHED, ENRICHMENT
from shopvoice.sources.namespace import Namespace
from shopvoice.sources.parquet import for_text_work
from shopvoice.sources.scratch import staging

_TEXT, _ANSWER = "_text_sha256", "_answer"


@dataclass(frozen=True)
class RelabellingReport:
    """Counts of distinct texts enriched, order ids whose enrichment changed, and rows written."""

    texts_enriched: int
    changed_orders: int
    rows_written: int


def relabel_reviews(
    namespace: Namespace, enrich: Enricher, where: Column | None = None
) -> RelabellingReport:
    """Re-enrich the stored reviews that match ``where`` (all by default) and update gold accordingly.

    Each distinct text is enriched once. Non-matching reviews keep their values, even if they share an order id
    or text with a matching review. Stored values are also kept where ``enrich`` returns null. The condition must
    be deterministic. After a failure, repeat the same call to complete the update. No emails are drafted.
    """
    spark = namespace.spark
    table = namespace.table(ENRICHED)
    table.recover()
    is_selected = has_text() if where is None else has_text() & where
    text_hash = sha2("review_text", 256)
    enrichment_struct = struct(*ENRICHMENT.names)
    updated_columns = {
        name: coalesce(col(_ANSWER)[name], name).alias(name)
        for name in ENRICHMENT.names
    }

    def with_text_hash(reviews: DataFrame) -> DataFrame:
        return reviews.withColumn(_TEXT, when(is_selected, text_hash))

    with staging(spark) as stage:
        selected = stage.keep(
            table.read()
            .filter(is_selected)
            .select(*ORDER_KEY, "review_text", *ENRICHMENT.names)
        )
        enriched_texts = enrich(
            for_text_work(selected.select("review_text").distinct())
        )
        staged_results = stage.write(
            enriched_texts.select(
                text_hash.alias(_TEXT), enrichment_struct.alias(_ANSWER)
            )
        )
        results = staged_results.read(spark)
        joined = match(selected.withColumn(_TEXT, text_hash), results, [_TEXT])
        staged_keys = stage.write(
            joined.filter(struct(*updated_columns.values()) != enrichment_struct)
            .select(ORDER_KEY)
            .distinct()
        )
        edits = []
        if staged_keys.rows:
            changed_keys = staged_keys.read(spark)
            updated_rows = join_lookup(
                stage.keep(with_text_hash(table.read_matching(changed_keys))),
                results,
                [_TEXT],
            ).withColumns(updated_columns)
            edits.append(
                TableEdit(
                    namespace,
                    ENRICHED,
                    changed_keys,
                    stage.keep(updated_rows.drop(_TEXT, _ANSWER)),
                )
            )
        rows_written = (
            apply_edits(namespace, edits, stage)
            if edits or has_pending_deltas(namespace)
            else {}
        )
    return RelabellingReport(
        staged_results.rows, staged_keys.rows, rows_written.get(ENRICHED, 0)
    )


def migrate_lexicon(
    namespace: Namespace, old_lexicon: Lexicon, enrich: WordListEnricher
) -> RelabellingReport:
    """Migrate layers enriched with ``old_lexicon`` to the lexicon of ``enrich``. The labels must be the same.

    Only reviews containing a word that differs between the lexicons can change, so the rest are skipped.
    """
    changed_words = old_lexicon.differing_words(enrich.lexicon)
    return relabel_reviews(
        namespace,
        enrich,
        exists(tokens("review_text"), lambda word: word.isin(changed_words)),
    )
