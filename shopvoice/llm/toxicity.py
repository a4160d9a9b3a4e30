"""Score toxicity by the weighted density of lexicon terms, and train a lexicon from labelled documents."""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    exp,
    explode,
    expr,
    lit,
    log,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shopvoice.functions.expressions import ColumnOrName, sql_string_list
from shopvoice.llm.folding import STEM_WILDCARD, TextNormalizer, TermMatcher
from shopvoice.llm.frames import alias_passthrough_columns, restore_passthrough_columns
from shopvoice.llm.texts import utf8_bytes
from shopvoice.operators.joins import union_by_name
from shopvoice.sources.scratch import staging

TOXICITY_THRESHOLD = 0.5
MAX_TRAINING_DOCUMENTS = 20_000
MAX_TERMS = 2000
PASSAGE_WORDS = 200

# Smoothing term added to every word count, so that a single match cannot dominate a short text.
_PADDING_WORDS = 50
_MIN_TOXIC_DOCUMENTS = 2
_MIN_LIFT = 4.0
_STEM_LENGTHS = range(3, 9)
_MIN_WORDS_PER_STEM = 3
_RIDGE, _LASSO = 0.01, 0.03
_TRAINING_ITERATIONS = 1000
_MATCHES_TYPE = pa.struct(
    {"terms": pa.list_(pa.int32()), "densities": pa.list_(pa.float64())}
)
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32(), "term": pa.string()})
_MASKED_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})
_PASSAGE_TYPE = pa.struct(
    {"score": pa.float64(), "start": pa.int32(), "end": pa.int32()}
)


@dataclass(frozen=True)
class ToxicLexicon:
    """Scores a text as the sigmoid of ``bias`` plus the summed ``weights`` of its matches per 100 words.

    Terms and ``exceptions`` follow the :class:`TermMatcher` syntax. Matches inside an exception are ignored,
    and a word that matches several terms counts once for each.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a toxicity ``score`` from 0 to 1 for each row's ``text``, along with the matched ``terms``.

        Scoring depends only on the text and needs no shuffle, so duplicate rows get the same score and empty
        input gives empty output. Null or empty text is scored as having no matches. Memory use per task is
        roughly 20x the size of the longest text.
        """
        terms = sorted(self.weights)
        term_names = _array_literal(terms, "string")
        weights = _array_literal([self.weights[term] for term in terms], "double")
        weighted_densities = zip_with(
            "found.terms",
            "found.densities",
            lambda term_idx, density: weights[term_idx] * density,
        )
        logit = aggregate(
            weighted_densities, lit(float(self.bias)), lambda acc, x: acc + x
        )
        matched_df = alias_passthrough_columns(
            docs, found=_match_terms("text", terms, self.exceptions)
        )
        return restore_passthrough_columns(
            matched_df,
            score=1 / (1 + exp(-logit)),
            terms=transform("found.terms", lambda term_idx: term_names[term_idx]),
        )

    def keep_clean(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Filter to the rows that score below ``threshold``, leaving their columns unchanged."""
        return restore_passthrough_columns(
            self.score(alias_passthrough_columns(docs, text=col("text"))).filter(
                col("score") < threshold
            )
        )

    def worst_passages(
        self, docs: DataFrame, window_size: int = PASSAGE_WORDS
    ) -> DataFrame:
        """Add the ``passage_score`` of the most toxic window of ``window_size`` words in each row's full ``text``.

        A toxic passage barely affects the score of a long document, so each window is scored in isolation. A text
        of up to ``window_size`` words is scored as a whole. ``passage_start`` (zero-based) and ``passage_end`` are
        code point offsets enclosing the matches that start in the window. Ties go to the earliest window. Text
        with no matches, including null or empty text, is scored as in :meth:`score` and gets null offsets.

        Rows are processed independently, as in :meth:`score`. Memory use per task is roughly 100x the longest text.
        """
        if window_size < 1:
            raise ValueError("a passage has at least one word")
        passages_df = alias_passthrough_columns(
            docs, worst=_find_most_toxic_passage("text", self, window_size)
        )
        return restore_passthrough_columns(
            passages_df,
            **{
                f"passage_{field.name}": col("worst")[field.name]
                for field in _PASSAGE_TYPE
            },
        )

    def mask(self, docs: DataFrame, min_weight: float = 0.0) -> DataFrame:
        """Mask terms weighted above ``min_weight`` with ``*`` and add their ``spans``.

        Intended for the output of :meth:`keep_clean`, where an isolated insult does not justify dropping a long
        text. Each span has a ``term`` and zero-based ``start`` and ``end`` offsets in code points. Spans may
        overlap, and the length of ``text`` is preserved. Text with no matches, including null or empty text,
        is unchanged and has no spans.

        Rows are processed independently, as in :meth:`score`. Memory use per task is roughly 100x the longest text.
        """
        terms = sorted(
            term for term, weight in self.weights.items() if weight > min_weight
        )
        masked_df = alias_passthrough_columns(
            docs, text=col("text"), masked=_mask_terms("text", terms, self.exceptions)
        )
        return restore_passthrough_columns(
            masked_df, text=coalesce("masked.text", "text"), spans=col("masked.spans")
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, json_str: str) -> "ToxicLexicon":
        return cls(**json.loads(json_str))


# Common English abusive terms, from mild to severe, with exceptions for benign phrases that contain them.
DEFAULT_TOXIC_LEXICON = ToxicLexicon(
    {
        **dict.fromkeys(["dumb", "fool", "jerk", "shut up", "stupid", "ugly"], 1.5),
        **dict.fromkeys(
            [
                "bastard*",
                "cretin*",
                "hate you",
                "idiot*",
                "imbecile*",
                "moron*",
                "scum",
                "scumbag*",
            ],
            3.0,
        ),
        **dict.fromkeys(["drop dead", "go to hell", "kill you", "kill yourself"], 6.0),
    },
    [
        "drop dead gorgeous",
        "dumb luck",
        "jerk chicken",
        "knee jerk",
        "pond scum",
        "soap scum",
        "ugly duckling",
    ],
)


def train_toxic_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    base_lexicon: ToxicLexicon = DEFAULT_TOXIC_LEXICON,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_terms: int = MAX_TERMS,
) -> ToxicLexicon:
    """Extend and reweight ``base_lexicon`` using ``docs`` joined to a 0/1 column of ``labels`` on ``doc_id``.

    Trains on the full texts of at most ``max_documents`` labelled IDs, sampled by hash. Up to ``max_terms`` words
    and stems that are much more frequent in toxic documents become candidates, and benign words that start with
    a candidate stem become exceptions. A non-negative logistic regression then fits the weights, which drops
    words that only co-occur with toxic ones. Only the sample's matches are collected to the driver.

    Null labels and IDs are ignored, and identical texts are deduplicated. Returns ``base_lexicon`` unless the
    sample contains both classes.
    """
    spark = docs.sparkSession
    valid_labels = labels.select(
        "doc_id", col(label).cast("double").alias("label")
    ).dropna()
    shuffled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .orderBy(xxhash64("doc_id"))
    )
    labelled_df = docs.select("doc_id", utf8_bytes("text").alias("text")).join(
        broadcast(shuffled_labels.limit(max_documents)), "doc_id"
    )
    with staging(spark) as stage:
        deduplicated_df = labelled_df.groupBy("text").agg(
            (avg("label") >= 0.5).alias("toxic")
        )
        sample = stage.write(deduplicated_df, toxic=count_if("toxic"))
        if not 0 < sample.metrics["toxic"] < sample.rows:
            return base_lexicon
        examples = sample.read(spark)
        mined_terms, mined_exceptions = _mine_candidate_terms(
            stage.keep(_count_terms_by_class(examples)), max_terms
        )
        normalize = TextNormalizer()
        base_terms = {
            normalize(term) + STEM_WILDCARD * term.endswith(STEM_WILDCARD)
            for term in base_lexicon.weights
        }
        terms = [*base_lexicon.weights, *sorted(set(mined_terms) - base_terms)]
        exceptions = [*base_lexicon.exceptions, *mined_exceptions]
        matched_df = examples.select(
            xxhash64("text").alias("order"),
            "toxic",
            _match_terms("text", terms, exceptions),
        )
        _, is_toxic, matches = (
            column.combine_chunks()
            for column in matched_df.toArrow().sort_by("order").columns
        )
    prior = np.array(
        [*(base_lexicon.weights.get(term, 0.0) for term in terms), base_lexicon.bias]
    )
    *weights, bias = (
        _fit_weights(matches, is_toxic.to_numpy(zero_copy_only=False), prior)
        .round(4)
        .tolist()
    )
    return ToxicLexicon(
        {term: weight for term, weight in zip(terms, weights, strict=True) if weight},
        exceptions,
        bias,
    )


def _match_terms(
    text: ColumnOrName, terms: Sequence[str], exceptions: Sequence[str]
) -> Column:
    """Return the indices of the ``terms`` found in the text and their ``densities`` per 100 words."""

    def match_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = TermMatcher(terms, exceptions)
        for texts in batches:
            rows = []
            for term_counts, word_count in (
                matcher.count(value.as_py().decode(errors="replace")) for value in texts
            ):
                rows.append(
                    (
                        sorted(term_counts),
                        [
                            100 * term_counts[term_idx] / (word_count + _PADDING_WORDS)
                            for term_idx in sorted(term_counts)
                        ],
                    )
                )
            yield pa.array(rows, _MATCHES_TYPE)

    # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for each reference to its result.
    udf = arrow_udf(
        match_batches, "struct<terms: array<int>, densities: array<double>>"
    ).asNondeterministic()
    return udf(utf8_bytes(text))


def _mask_terms(
    text: ColumnOrName, terms: Sequence[str], exceptions: Sequence[str]
) -> Column:
    """Return the masked ``text`` and the match ``spans``.

    The text is null if nothing matched, to avoid serializing it back to the JVM.
    """

    def mask_text(
        matcher: TermMatcher, text: str
    ) -> tuple[str | None, list[tuple[int, int, str]]]:
        spans = [
            (start, end, terms[term_idx])
            for start, end, term_idx in matcher.locate(text)
        ]
        pieces = []
        cursor = 0
        for start, end, _ in spans:
            pieces += [text[cursor:start], "*" * (end - max(start, cursor))]
            cursor = max(cursor, end)
        return "".join([*pieces, text[cursor:]]) if spans else None, spans

    def mask_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = TermMatcher(terms, exceptions)
        for texts in batches:
            yield pa.array(
                [
                    mask_text(matcher, value.as_py().decode(errors="replace"))
                    for value in texts
                ],
                _MASKED_TYPE,
            )

    udf = arrow_udf(
        mask_batches,
        "struct<text: string, spans: array<struct<start: int, end: int, term: string>>>",
    )
    return udf.asNondeterministic()(utf8_bytes(text))


def _find_most_toxic_passage(
    text: ColumnOrName, lexicon: ToxicLexicon, window_size: int
) -> Column:
    """Return the ``score``, ``start`` and ``end`` of the top-scoring ``window_size``-word window starting at a match."""
    terms = sorted(term for term, weight in lexicon.weights.items() if weight)
    weights = np.array([lexicon.weights[term] for term in terms])

    def score_density(density: float) -> float:
        return (1 + math.tanh((lexicon.bias + density) / 2)) / 2

    def find_passage(
        matcher: TermMatcher, normalizer: TextNormalizer, text: str
    ) -> tuple[float, int | None, int | None]:
        # Deduplicate matches: a symbol can be normalized in two ways, giving the same match two end offsets.
        ends = {(start, term_idx): end for start, end, term_idx in matcher.locate(text)}
        if not ends:
            return score_density(0.0), None, None
        starts, term_indices, ends = np.array(
            sorted((*match, end) for match, end in ends.items())
        ).T
        word_ends = np.array([end for _, end in normalizer.origins(text)])
        word_indices = word_ends.searchsorted(starts, "right")
        prefix_sums = np.append(0, np.cumsum(weights[term_indices]))
        window_starts = word_indices.searchsorted(word_indices)
        window_ends = word_indices.searchsorted(word_indices + window_size)
        window_sums = (prefix_sums[window_ends] - prefix_sums[window_starts]).round(6)
        max_idx = window_sums.argmax()
        density = (
            100
            * window_sums[max_idx]
            / (min(window_size, len(word_ends)) + _PADDING_WORDS)
        )
        return (
            score_density(density),
            int(starts[max_idx]),
            int(ends[max_idx : window_ends[max_idx]].max()),
        )

    def find_passages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = TermMatcher(terms, lexicon.exceptions)
        normalizer = TextNormalizer()
        for texts in batches:
            yield pa.array(
                [
                    find_passage(
                        matcher, normalizer, value.as_py().decode(errors="replace")
                    )
                    for value in texts
                ],
                _PASSAGE_TYPE,
            )

    return arrow_udf(
        find_passages, "struct<score: double, start: int, end: int>"
    ).asNondeterministic()(utf8_bytes(text))


def _count_terms_by_class(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` examples that contain each normalized word (``term``)."""

    def extract_distinct_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        normalize = TextNormalizer()
        for texts in batches:
            normalized_texts = (
                normalize(value.as_py().decode(errors="replace")) for value in texts
            )
            yield pa.array(
                [" ".join(set(text.split())) for text in normalized_texts], pa.string()
            )

    words = explode(
        split(arrow_udf(extract_distinct_words, "string")("text"), " ")
    ).alias("term")
    counts = count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean")
    return (
        examples.select("toxic", words)
        .filter(col("term") != "")
        .groupBy("term")
        .agg(*counts)
    )


def _mine_candidate_terms(
    term_counts: DataFrame, max_terms: int
) -> tuple[list[str], list[str]]:
    """Return the candidate terms and, as exceptions, the benign words that match a candidate stem."""
    term = col("term")
    toxic = col("toxic")
    clean = col("clean")
    total_toxic, total_clean = term_counts.agg(F.sum(toxic), F.sum(clean)).first()
    lift = toxic / (clean + 1) * ((total_clean or 1) / (total_toxic or 1))
    prefixes = (
        when(
            F.length(term) >= length, concat(term.substr(1, length), lit(STEM_WILDCARD))
        )
        for length in _STEM_LENGTHS
    )
    stemmed_df = term_counts.withColumn(
        "stem", explode(array_compact(array(*prefixes)))
    )
    stem_counts = stemmed_df.groupBy(col("stem").alias("term")).agg(
        F.sum(toxic).alias("toxic"),
        F.sum(clean).alias("clean"),
        count_if(toxic > 0).alias("words"),
    )
    candidates = union_by_name(
        term_counts, stem_counts.filter(col("words") >= _MIN_WORDS_PER_STEM)
    )
    high_lift_df = candidates.filter(
        (toxic >= _MIN_TOXIC_DOCUMENTS) & (lift >= _MIN_LIFT)
    )
    mined_terms = [
        row.term
        for row in high_lift_df.orderBy(desc(toxic * log(lift)), term).take(max_terms)
    ]

    has_mined_stem = expr(f"stem IN ({sql_string_list(['', *mined_terms])})")
    benign_df = stemmed_df.filter(
        (clean >= _MIN_TOXIC_DOCUMENTS) & (lift < _MIN_LIFT / 2) & has_mined_stem
    ).drop("stem")
    return mined_terms, sorted(
        row.term
        for row in benign_df.distinct().orderBy(desc(clean), term).take(max_terms)
    )


def _fit_weights(
    matches: pa.StructArray, is_toxic: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Return the term weights followed by the bias.

    Fitted by accelerated projected gradient descent, with regularization towards ``prior``.
    """
    terms, densities = matches.flatten()
    rows = np.append(terms.value_parent_indices().to_numpy(), np.arange(len(is_toxic)))
    columns = np.append(
        terms.flatten().to_numpy(), np.full(len(is_toxic), len(prior) - 1)
    )
    values = np.append(densities.flatten().to_numpy(), np.ones(len(is_toxic)))
    is_term = np.arange(len(prior)) < len(prior) - 1
    # Step sizes based on this curvature bound let all weights update simultaneously without overshooting.
    curvature = (
        np.bincount(columns, values * np.bincount(rows, values)[rows], len(prior)) / 4
        + _RIDGE
    )
    weights = lookahead = prior
    for step in range(_TRAINING_ITERATIONS):
        residuals = (
            1 + np.tanh(np.bincount(rows, values * lookahead[columns]) / 2)
        ) / 2 - is_toxic
        gradient = np.bincount(
            columns, values * residuals[rows], len(prior)
        ) + _RIDGE * (lookahead - prior)
        new_weights = lookahead - (gradient + _LASSO * (prior == 0)) / curvature
        new_weights[is_term & (new_weights < 0)] = 0
        weights, lookahead = new_weights, new_weights + (
            new_weights - weights
        ) * step / (step + 3)
    return weights


def _array_literal(values: Sequence, element_type: str) -> Column:
    return F.from_json(lit(json.dumps(values)), f"array<{element_type}>")
