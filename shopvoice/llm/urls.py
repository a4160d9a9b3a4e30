"""Classify URLs by rules, falling back to the host's reputation in the link graph when no rule matches.

Trust propagates from trusted hosts along their outbound links (TrustRank; Gyongyi et al., 2004). Distrust
propagates from blocked hosts back along their inbound links (Anti-TrustRank; Krishnan and Raj, 2006).
Distrust is split across all inbound links, so a large link farm dilutes it. Exposure is not diluted: it is
the probability that a random walk along a host's outbound links reaches a blocked host.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
)

from shopvoice.functions.expressions import ColumnOrName, as_column
from shopvoice.llm.frames import (
    SkewSalter,
    alias_passthrough_columns,
    restore_passthrough_columns,
    get_shuffle_partitions,
)
from shopvoice.llm.texts import null_to_empty
from shopvoice.operators.joins import match, union_by_name
from shopvoice.sources.scratch import materialize, staging

ALLOW, BLOCK = "allow", "block"
_EXPOSED = "exposed"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINK_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?(//[^?#"'\s<>]+)"""
)
_PARENT_DOMAIN_PATTERN = r"^[^.]+\.([^.]+\..+)$"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and all its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class PropagationConfig:
    """Random walk settings for reputation propagation.

    A walk continues with probability ``damping``, and iteration stops once its remaining mass is below
    ``tolerance``. Each seed starts with a mass of ``1 - damping``. Hosts with exposure below ``threshold`` are
    never blocked; with the defaults, a host reaches it when a quarter of its links point directly to blocked seeds.
    """

    damping: float = 0.6
    tolerance: float = 0.005
    threshold: float = 0.15


def host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return _ascii_lower(regexp_extract(null_to_empty(url), _URL_PATTERN, 1))


def path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return regexp_extract(null_to_empty(url), _URL_PATTERN, 2)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the host's reputation scores to each page.

    The longest matching rule applies, and block takes precedence over allow on ties. Unmatched pages get their
    host's verdict from :func:`compute_host_reputation`, which also provides ``trust``, ``distrust`` and ``exposure``.
    A host becomes a seed if rules allow (or block) more than half of its pages or, if it has no pages, more than
    half of its inbound links. ``seeds`` can supply more (``host``, ``verdict``) rows, such as a blocklist of any size.

    A null or malformed ``url`` gets an empty host and path, has no reputation, and is allowed. Null ``html`` has
    no links. Duplicate rows are preserved, empty input gives empty output, and other columns pass through
    unless they share a name with an output column. The HTML is scanned once and aggregated to host pairs.
    """
    parsed_df = alias_passthrough_columns(
        pages, host=host("url"), path=path("url"), html=col("html")
    )
    pages_with_rule = parsed_df.withColumn("rule", _first_matching_rule(rules))
    verdict = col("rule.verdict")
    count_exprs = [
        count("*").alias("rows"),
        *(count_if(verdict == name).alias(name) for name in (ALLOW, BLOCK)),
    ]
    host_counts = materialize(pages_with_rule.groupBy("host").agg(*count_exprs))
    links_with_rule = extract_page_links(parsed_df).withColumn(
        "rule", _first_matching_rule(rules)
    )
    link_counts = materialize(
        links_with_rule.groupBy("source", "host").agg(*count_exprs)
    )
    inbound_counts = link_counts.groupBy("host").agg(
        *(F.sum(name).alias(name) for name in ("rows", ALLOW, BLOCK))
    )
    majority_verdict = coalesce(
        *(when(2 * col(name) > col("rows"), name) for name in (ALLOW, BLOCK))
    )
    rule_seeds = (
        union_by_name(host_counts, inbound_counts.join(host_counts, "host", "anti"))
        .select("host", majority_verdict.alias("verdict"))
        .dropna()
    )
    extra_seeds = (
        []
        if seeds is None
        else [seeds.select(_ascii_lower("host").alias("host"), "verdict")]
    )
    all_seeds = materialize(union_by_name(rule_seeds, *extra_seeds))
    links = union_by_name(
        link_counts.select("source", col("host").alias("target")),
        build_parent_domain_links(host_counts, all_seeds),
    )
    reputation = compute_host_reputation(links, all_seeds, propagation)

    joined_df = SkewSalter(host_counts, "host").attach(
        pages_with_rule.drop("html"), reputation, xxhash64("path")
    )
    return restore_passthrough_columns(
        joined_df,
        host=col("host"),
        path=col("path"),
        rule=col("rule.name"),
        verdict=coalesce(verdict, "host_verdict", lit(ALLOW)),
        trust=coalesce("trust", lit(0.0)),
        distrust=coalesce("distrust", lit(0.0)),
        exposure=coalesce("exposure", lit(0.0)),
    )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Extract the ``host`` and ``path`` of absolute links in each page's ``html``, with the page's host as ``source``."""
    links = array_distinct(
        regexp_extract_all(null_to_empty("html"), lit(_LINK_PATTERN), 1)
    )
    exploded_df = pages.select(
        col("host").alias("source"), explode(links).alias("link")
    )
    url = concat(lit(":"), "link")
    return exploded_df.select(
        "source", host(url).alias("host"), greatest(path(url), lit("/")).alias("path")
    )


def build_parent_domain_links(hosts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Link each ``host`` to its parent domain if the parent is a seed, so new subdomains inherit its reputation.

    The links are one-way, so nothing propagates between siblings such as two sites under ``co.uk``.
    """
    parent_links = hosts.select(
        col("host").alias("source"),
        regexp_extract("host", _PARENT_DOMAIN_PATTERN, 1).alias("target"),
    )
    return match(
        parent_links, seeds.select(col("host").alias("target")), ["target"], "semi"
    )


def compute_host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Compute ``trust``, ``distrust``, ``exposure`` and ``host_verdict`` for each host reachable from a seed.

    Trust and distrust are personalised PageRank scores: trust propagates forward from allowed seeds, and distrust
    backward from blocked seeds. Exposure is the probability that the first seed reached by a random walk from
    the host is blocked. A walk ends at a host with no outbound links. Links are deduplicated; self-links and
    null or empty hosts are ignored.

    A host whose exposure reaches the threshold is blocked, unless its trust is at least as high as both its
    distrust and ``1 - damping`` times its exposure, which represents its distrust undiluted by other hosts.
    """
    valid_links = links.filter(
        (col("source") != col("target")) & (col("source") != "") & (col("target") != "")
    )

    def build_node(host_col: str, verdict: Column) -> Column:
        return struct(col(host_col).alias("host"), verdict.alias("verdict"))

    def build_edges(
        links_df: DataFrame,
        verdict: str,
        src_col: str,
        dst_col: str,
        degree_node: Column,
    ) -> DataFrame:
        endpoints = (
            build_node(src_col, lit(verdict)).alias("node"),
            build_node(dst_col, lit(verdict)).alias("next"),
        )
        return links_df.select(*endpoints, degree_node.alias("divider"))

    distinct_links = materialize(valid_links.select("source", "target").distinct())
    valid_seeds = seeds.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    non_seed_links = match(
        distinct_links,
        valid_seeds.select(col("host").alias("source")),
        ["source"],
        "left_anti",
    )
    out_degree_node = build_node("source", lit(ALLOW))
    in_degree_node = build_node("target", lit(BLOCK))
    edges = union_by_name(
        build_edges(distinct_links, ALLOW, "source", "target", out_degree_node),
        build_edges(distinct_links, BLOCK, "target", "source", in_degree_node),
        build_edges(non_seed_links, _EXPOSED, "target", "source", out_degree_node),
    )
    all_seeds = union_by_name(
        valid_seeds,
        valid_seeds.filter(col("verdict") == BLOCK).withColumn(
            "verdict", lit(_EXPOSED)
        ),
    )
    seed_nodes = all_seeds.select(
        build_node("host", col("verdict")).alias("node")
    ).distinct()
    ranks = _personalised_pagerank(edges, seed_nodes, propagation)

    def sum_mass(verdict: str) -> Column:
        return F.round(
            F.sum(when(col("node.verdict") == verdict, col("mass")).otherwise(0.0)), 9
        )

    scores = ranks.groupBy("node.host").agg(
        sum_mass(ALLOW).alias("trust"),
        sum_mass(BLOCK).alias("distrust"),
        sum_mass(_EXPOSED).alias("unshared"),
    )
    exposure = F.round(col("unshared") / (1 - propagation.damping), 9)
    is_blocked = (exposure >= propagation.threshold) & (
        greatest("distrust", "unshared") > col("trust")
    )
    classified_df = scores.withColumns(
        {"exposure": exposure, "host_verdict": when(is_blocked, BLOCK).otherwise(ALLOW)}
    )
    return materialize(classified_df.drop("unshared"))


def _personalised_pagerank(
    edges: DataFrame, seed_nodes: DataFrame, propagation: PropagationConfig
) -> DataFrame:
    """Compute the ``mass`` accumulated at each ``node`` by random walks from ``seed_nodes``.

    Each edge propagates its node's mass to ``next``, divided by the out-degree of its ``divider`` node.
    Edges are salted and partitioned once, so each iteration shuffles only the mass still propagating. Every
    iteration is written to the shared staging directory, from which the cached edges can also be reloaded.
    """
    spark = edges.sparkSession
    damping = propagation.damping
    if not (0 < damping < 1 and 0 < propagation.tolerance < 1):
        raise ValueError("damping and tolerance lie between 0 and 1")
    with staging(spark) as stage:
        edges = stage.keep(edges)
        degrees = stage.keep(edges.groupBy("node").agg(count("*").alias("rows")))
        salter = SkewSalter(degrees, "node")
        edges_by_divider = edges.select(
            col("node").alias("origin"), "next", col("divider").alias("node")
        )
        edges_with_degree = salter.attach(
            edges_by_divider, degrees, xxhash64("origin", "next")
        )
        edges_by_origin = edges_with_degree.select(
            col("origin").alias("node"), "next", "rows"
        )
        salted_edges = stage.keep(salter.spread(edges_by_origin, xxhash64("next")))
        join_keys = ["node", "salt"]
        partitioned_edges = (
            salted_edges.repartition(get_shuffle_partitions(edges), *join_keys)
            .sortWithinPartitions(*join_keys)
            .persist()
        )
        try:
            iterations = [stage.write(seed_nodes.withColumn("mass", lit(1 - damping)))]
            for _ in range(math.ceil(math.log(propagation.tolerance, damping)) - 1):
                if iterations[-1].rows:
                    contributions = partitioned_edges.join(
                        salter.replicate(iterations[-1].read(spark)), join_keys
                    )
                    incoming_mass = F.sum(damping * col("mass") / col("rows")).alias(
                        "mass"
                    )
                    iterations.append(
                        stage.write(
                            contributions.groupBy(col("next").alias("node")).agg(
                                incoming_mass
                            )
                        )
                    )
        finally:
            partitioned_edges.unpersist()
        mass_df = union_by_name(*(iteration.read(spark) for iteration in iterations))
        return materialize(mass_df.groupBy("node").agg(F.sum("mass").alias("mass")))


def _ascii_lower(text: ColumnOrName) -> Column:
    return translate(as_column(text), string.ascii_uppercase, string.ascii_lowercase)


def _first_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the highest-priority matching rule, or null if none matches."""
    rule_exprs = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(lit(str(rule)).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, str(rule))
        )
    ]
    return coalesce(
        *rule_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )
