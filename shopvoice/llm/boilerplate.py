"""Removal of lines that a site repeats across its pages, such as menus, footers and licence notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    size,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shopvoice.functions.expressions import (
    ColumnOrName,
    as_column,
    with_pushdown_barrier,
)
from shopvoice.llm.frames import (
    SkewSalter,
    alias_passthrough_columns,
    restore_passthrough_columns,
)
from shopvoice.llm.texts import null_to_empty
from shopvoice.operators.joins import match, union_by_name
from shopvoice.sources.scratch import materialize

# A site's notices come in several variants, each of which may appear on under 1% of its pages.
BOILERPLATE_RATIO = 0.005
MIN_PAGES = 3
NEAR_DUPLICATE_RATIO = 0.8
_WHITESPACE_CHARS = " \t\r"


def drop_boilerplate(
    docs: DataFrame,
    site: ColumnOrName = "source",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove per-site boilerplate from each document's ``text`` and add a ``lines_removed`` count.

    A line is boilerplate on a site if it appears on more than ``ratio`` of the site's pages and on at least
    ``min_pages`` pages, which protects small sites. The same line may be ordinary content on another site. ``site``
    can be any column, such as :func:`shopvoice.llm.urls.host` of a URL; rows with a null site are treated as one site.

    Text is split on line feeds, and lines are compared after trimming spaces, tabs and carriage returns.
    Blank lines are always kept. A line counts once per page, and identical texts on a site count as one page,
    so repeated crawls do not turn a page's content into boilerplate. Null text is treated as an empty page and
    stays null. A page containing only boilerplate is kept with empty text.

    Near-duplicate pages containing a line also count as one page, so their shared body is preserved. A page is a
    near-duplicate if at least ``NEAR_DUPLICATE_RATIO`` of its lines are repeated, regardless of line or page length.
    Lines on over half of the site's pages form its template: they are excluded from that ratio and always removed.

    Empty input gives empty output. Other columns pass through, except an existing ``lines_removed``. Task memory is
    a small multiple of the longest text. Counting shuffles only 64-bit line hashes. Large sites are salted when their
    boilerplate lists are joined back, and Spark shuffles the texts only if the lists are too large to broadcast.
    """
    if not 0 <= ratio <= 1:
        raise ValueError("the boilerplate ratio is a share from 0 to 1")
    pages = alias_passthrough_columns(
        docs, site=as_column(site), text=col("text").cast("string")
    )
    site_boilerplate = materialize(_find_site_boilerplate(pages, ratio, min_pages))
    salter = SkewSalter(site_boilerplate, "site")
    # Materialize the lists so that Spark knows their size before it starts shuffling the texts.
    salted_boilerplate = materialize(salter.replicate(site_boilerplate.drop("rows")))
    joined = match(
        salter.spread(pages, xxhash64("text")), salted_boilerplate, ["site", "salt"]
    )
    with_lines = joined.withColumn("lines", split("text", "\n")).withColumn(
        "keys", with_pushdown_barrier(_keys(col("lines")))
    )
    with_matches = with_lines.withColumn(
        "found", with_pushdown_barrier(array_intersect("keys", "boilerplate"))
    )

    def should_keep_line(_: Column, position: Column) -> Column:
        return ~array_contains("found", col("keys")[position]).eqNullSafe(True)

    cleaned = with_matches.withColumn("kept", F.filter("lines", should_keep_line))
    removed_count = coalesce(array_size("lines") - array_size("kept"), lit(0))
    return restore_passthrough_columns(
        cleaned, text=array_join("kept", "\n"), lines_removed=removed_count
    )


def _keys(lines: Column) -> Column:
    """Hash each trimmed line, returning null for blank lines."""
    trimmed = transform(lines, lambda line: btrim(line, lit(_WHITESPACE_CHARS)))
    return transform(trimmed, lambda line: when(line != "", xxhash64(line)))


def _find_site_boilerplate(pages: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """Return each ``site`` with its row count (``rows``) and its ``boilerplate`` line hashes.

    The list size is bounded by ``1 / ratio`` times the site's average number of lines per page.
    """
    text = null_to_empty("text")
    line_hashes = array_compact(array_distinct(_keys(split(text, "\n"))))
    distinct_pages = materialize(
        pages.groupBy(
            "site", xxhash64(text).alias("page"), line_hashes.alias("lines")
        ).agg(count("*").alias("rows"))
    )
    site_totals = materialize(
        distinct_pages.groupBy("site").agg(
            count("*").alias("pages"), F.sum("rows").alias("rows")
        )
    )
    salter = SkewSalter(site_totals, "site")

    def find_frequent_lines(
        df: DataFrame, hashes_col: str, page_count: Column
    ) -> DataFrame:
        counts = (
            df.withColumn("key", explode(hashes_col))
            .groupBy("site", "key")
            .agg(page_count.alias("containing"))
            .filter(col("containing") >= min_pages)
        )
        with_totals = salter.attach(counts, site_totals.drop("rows"), col("key"))
        return with_totals.filter(col("containing") / col("pages") > ratio)

    template_key = when(2 * col("containing") > col("pages"), col("key"))
    candidates = materialize(
        find_frequent_lines(distinct_pages, "lines", count("*"))
        .groupBy("site")
        .agg(
            collect_list("key").alias("repeated"),
            collect_list(template_key).alias("template"),
        )
    )
    flagged = _flag_near_duplicates(
        salter.attach(distinct_pages, candidates, col("page"))
    )
    deduplicated_page_count = count_if(~col("is_near_copy")) + F.max(
        col("is_near_copy").cast("int")
    )
    combined = union_by_name(
        find_frequent_lines(flagged, "found", deduplicated_page_count).select(
            "site", "key"
        ),
        candidates.select("site", explode("template").alias("key")),
        site_totals.drop("pages"),
    )
    return combined.groupBy("site").agg(
        F.sum("rows").alias("rows"), collect_set("key").alias("boilerplate")
    )


def _flag_near_duplicates(pages: DataFrame) -> DataFrame:
    """Add ``found``, each page's ``repeated`` lines outside the ``template``, and the ``is_near_copy`` flag."""
    with_body = pages.withColumn(
        "body", with_pushdown_barrier(array_except("lines", "template"))
    )
    with_matches = with_body.withColumn(
        "found", with_pushdown_barrier(array_intersect("body", "repeated"))
    )
    return with_matches.withColumn(
        "is_near_copy", try_divide(size("found"), size("body")) >= NEAR_DUPLICATE_RATIO
    )
